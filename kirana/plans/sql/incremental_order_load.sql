-- Merging late batches converges on the full rebuild of the fact.
SELECT * FROM clean
