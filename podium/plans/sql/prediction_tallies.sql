-- One row per prediction option with its votes, the question total and the share.
WITH q AS (
    SELECT question, options, closed, sort_order,
           CAST(COALESCE(list_sum(list_transform(options, lambda o: COALESCE(o.votes, 0))), 0) AS BIGINT) AS question_total
    FROM predictions
), opts AS (
    SELECT question, closed, sort_order, question_total,
           unnest(options) AS o, generate_subscripts(options, 1) - 1 AS option_pos
    FROM q
)
SELECT question, CAST(option_pos AS INTEGER) AS option_pos, o.label AS label, o.votes AS votes, question_total,
       CASE WHEN o.votes IS NOT NULL AND question_total <> 0 THEN o.votes::DOUBLE / question_total END AS share,
       closed, sort_order
FROM opts
