SELECT bucket_no::INTEGER AS bucket_no, upper_bound
FROM unnest([0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.97, 0.99, 1, NULL]::DOUBLE[])
  WITH ORDINALITY AS bounds(upper_bound, bucket_no)
