WITH texts AS (
  SELECT 'document' AS side, doc_id AS id, text FROM documents
  UNION ALL SELECT 'item', item_id, text FROM benchmark
), terms AS (
  SELECT side, id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM texts
), counts AS (
  SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE side = 'document' GROUP BY ALL
), norms AS (
  SELECT doc_id, 75 + 25 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS norm
  FROM counts GROUP BY doc_id
), weights AS (
  SELECT term,
    floor(1000 * ln((2 * (SELECT count(*) FROM norms) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
  FROM counts GROUP BY term
), scores AS (
  SELECT id AS item_id, doc_id,
    sum(weight * (1000000000 * tf // (1000 * tf + 12 * norm)))::BIGINT AS score
  FROM terms JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
  WHERE side = 'item' GROUP BY ALL
)
SELECT item_id,
  (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
  doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
