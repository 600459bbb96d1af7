SELECT bucket_no::INTEGER AS bucket_no, upper_bound,
  lag(upper_bound, 1, 0) OVER (ORDER BY bucket_no) AS lower_bound
FROM unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10, NULL]::DOUBLE[])
  WITH ORDINALITY AS bounds(upper_bound, bucket_no)
