SELECT customer_id, score, score_rank, band FROM stand_in_bands WHERE as_of = DATE '2026-08-31'
