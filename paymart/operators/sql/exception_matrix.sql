-- needs: mart_reconciliation_exceptions
SELECT exception_type, small, mid, large, small + mid + large AS total
FROM (SELECT exception_type,
             count(*) FILTER (WHERE size_tier = 'small') AS small,
             count(*) FILTER (WHERE size_tier = 'mid') AS mid,
             count(*) FILTER (WHERE size_tier = 'large') AS large
      FROM mart_reconciliation_exceptions
      WHERE exception_type IN ('unmatched', 'partial_large_delta', 'partial_small_delta')
      GROUP BY exception_type) t
