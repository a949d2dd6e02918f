"""The results of the corpus jobs in DuckDB SQL, where SQL can state them. The tests compare the two."""

CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), phrases AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN widths ON item_id IS NULL OR width = least(len(words), 13)
), hits AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.start, d.start + d.width)) AS place
    FROM phrases d JOIN phrases b USING (phrase)
    WHERE d.item_id IS NULL AND b.item_id IS NOT NULL
), summed AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN summed USING (doc_id)
WHERE item_id IS NULL
"""

DIVERGENCE_REPORT_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term,
           1 + 1000000000::HUGEINT * (count(*) + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS usual
    FROM uses GROUP BY lang, term HAVING count(DISTINCT document) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), shares AS (
    SELECT lang, source, term, used, usual,
           1 + 1000000000::HUGEINT * (coalesce(used, 0) + 2)
               // sum(coalesce(used, 0) + 2) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS used FROM uses GROUP BY ALL) USING (lang, source, term)
), differences AS (
    SELECT lang, a.source, b.source AS item, (a.p - b.p) * (a.p - b.p) // (a.p + b.p) AS value
    FROM shares a JOIN shares b USING (lang, term)
    UNION ALL
    SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)
), parts AS (
    SELECT lang, source, 'pair' AS part, item, sum(value) AS value FROM differences WHERE source != item GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - usual) * (p - usual) // (p + usual) FROM shares WHERE used > 0 AND p > usual
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""
