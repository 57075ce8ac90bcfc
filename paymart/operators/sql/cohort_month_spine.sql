-- needs: cohort_sizes
SELECT c.cohort_month, c.smbs_enrolled, CAST(o.k AS INTEGER) AS month_offset,
       CAST(c.cohort_month + to_months(CAST(o.k AS INTEGER)) AS DATE) AS target_month
FROM cohort_sizes c CROSS JOIN (SELECT range AS k FROM range(0, 18)) o
