-- Review outcomes and times by kind and model.
SELECT kind, model_ref, count(*) AS proposed, count(*) FILTER (decision = 'approved') AS approved,
       count(*) FILTER (decision = 'edited') AS edited, count(*) FILTER (decision = 'rejected') AS rejected,
       proposed - approved - edited - rejected AS undecided,
       approved / nullif(proposed - undecided, 0) AS acceptance_rate,
       edited / nullif(proposed - undecided, 0) AS correction_rate,
       avg(t_generated_ms) AS avg_generated_ms, avg(t_review_ms) AS avg_review_ms
FROM suggestions GROUP BY kind, model_ref
