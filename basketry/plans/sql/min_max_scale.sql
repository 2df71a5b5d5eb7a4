, mm AS (
  SELECT min(recency)::DOUBLE AS r0, max(recency)::DOUBLE AS r1, min(frequency)::DOUBLE AS f0,
         max(frequency)::DOUBLE AS f1, min(monetary) AS m0, max(monetary) AS m1 FROM rfm
)
SELECT customer_id, recency, frequency, monetary,
       CASE WHEN r1 > r0 THEN (recency - r0) / (r1 - r0) ELSE 0.0 END AS recency_scaled,
       CASE WHEN f1 > f0 THEN (frequency - f0) / (f1 - f0) ELSE 0.0 END AS frequency_scaled,
       CASE WHEN m1 > m0 THEN (monetary - m0) / (m1 - m0) ELSE 0.0 END AS monetary_scaled
FROM rfm, mm
