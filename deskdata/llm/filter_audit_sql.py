"""Reference SQL for the filter interaction audit of documents."""

#: Every filter order and step, from the failures of each document.
FILTER_ORDER_AUDIT_SQL = r"""
WITH split AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), failed AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
         concat(
           CASE WHEN len(words) < 100 THEN 'A' END,
           CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
           CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text) THEN 'C' END,
           CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
           CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END) AS fails
  FROM split LEFT JOIN labels USING (doc_id)
), counted AS (
  SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
  FROM failed GROUP BY ALL
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
  SELECT filter_order, step, filter_order[step] AS letter, left(filter_order, step - 1) AS before
  FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), judged AS (
  SELECT part, filter_order, step, letter, n, good, toxic, contains(fails, letter) AS failing,
         translate(before, fails, '') = before AS reached, fails = letter AS alone
  FROM counted, steps
), summed AS (
  SELECT part, filter_order, step, letter,
         coalesce(sum(n) FILTER (reached AND NOT failing), 0) AS kept,
         coalesce(sum(n) FILTER (reached AND failing), 0) AS removed,
         coalesce(sum(n) FILTER (NOT reached AND failing), 0) AS redundant,
         coalesce(sum(n) FILTER (alone), 0) AS unique_fails,
         coalesce(sum(good) FILTER (reached AND failing), 0) AS good_lost,
         coalesce(sum(toxic) FILTER (reached AND failing), 0) AS toxic_lost
  FROM judged GROUP BY ALL
)
SELECT part, filter_order, step::INT AS step, kept::BIGINT AS kept, removed::BIGINT AS removed,
       redundant::BIGINT AS redundant, unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost,
       toxic_lost::BIGINT AS toxic_lost, (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM summed
"""
