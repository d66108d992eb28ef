-- However the requests arrive, the answers are those of the batch job.
SELECT * FROM {{request_scoring}}
