-- The stream ends with the scores of the batch job.
{score_batch}
