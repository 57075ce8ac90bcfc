-- needs: success_trend
SELECT issue_month, CAST(sum(original_vcs) AS BIGINT) AS original_vcs FROM success_trend GROUP BY issue_month
