SELECT study_seq, animal_id, date_trunc('week', record_date)::DATE AS week_start, count(*) AS n_days,
  avg(milk_kg) AS milk_mean,
  milk_mean * weighted_avg(if(fat_pct > 0 AND fat_pct <= 15, fat_pct, NULL), milk_kg) / 100 AS fat_kg,
  milk_mean * weighted_avg(if(protein_pct > 0 AND protein_pct <= 15, protein_pct, NULL), milk_kg) / 100 AS protein_kg,
  milk_mean * weighted_avg(if(lactose_pct > 0 AND lactose_pct <= 15, lactose_pct, NULL), milk_kg) / 100 AS lactose_kg
FROM (
  FROM production_records
  WHERE sheet = 'Milk' AND animal_id IS NOT NULL AND record_date IS NOT NULL AND milk_kg > 0 AND milk_kg <= 100
  QUALIFY row_number() OVER (PARTITION BY study_seq, animal_id, record_date ORDER BY row_id DESC) = 1
)
GROUP BY study_seq, animal_id, week_start
