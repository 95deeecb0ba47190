-- uses: readings, current_rows
WITH calibrations AS (
  SELECT *, try_cast(setting AS DOUBLE) AS factor
  FROM current_rows
  WHERE sheet IN ('GreenFeedSettings', 'RespirationChamberSettings') AND parameter = 'ch4_factor'
    AND regexp_full_match(setting, '-?[0-9]+(\.[0-9]+)?') AND factor > 0 AND factor <= 2
)
SELECT row_id, record_date AS calibrated_on, factor, ch4 * factor AS ch4_calibrated
FROM readings r
LEFT JOIN calibrations c ON c.study_seq = r.study_seq AND c.device_id = r.device_id AND record_date <= utc_date
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY record_date DESC, row_no DESC, factor DESC) = 1
