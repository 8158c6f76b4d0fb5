-- The successful requests that have a rating.
SELECT * FROM ($logs) WHERE status = 'success' AND quality_score IS NOT NULL
