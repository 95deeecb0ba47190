-- uses: readings, feedings
SELECT r.study_seq, ((epoch_us(measured_at) - epoch_us(fed_at)) // 3600000000)::INT AS hours_since,
  count(*) AS n_readings, count(DISTINCT r.animal_id) AS n_animals, avg(ch4) AS ch4_mean
FROM readings r
ASOF JOIN feedings f ON f.study_seq = r.study_seq AND f.animal_id = r.animal_id AND fed_at <= measured_at
WHERE hours_since < 24
GROUP BY ALL
