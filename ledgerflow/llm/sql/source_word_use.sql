-- How far the sources of each language differ in their words, term by term for every pair of sources.
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
    FROM documents
), words AS (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), terms AS (
    SELECT lang, term, count(*) AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), langs AS (
    SELECT lang, count(*) AS kept, sum(total) AS lang_words FROM terms GROUP BY lang
), found AS (
    SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN terms USING (lang, term) GROUP BY ALL
), pairs AS (
    SELECT DISTINCT lang, source FROM texts
), sizes AS (
    SELECT lang, source, coalesce(sum(n), 0) AS size FROM pairs LEFT JOIN found USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT lang, source, term, coalesce(n, 0) AS n,
        1 + 1000000000::HUGEINT * (coalesce(n, 0) + 1) // (size + kept)::HUGEINT AS p,
        1 + 1000000000::HUGEINT * (total + 1) // (lang_words + kept)::HUGEINT AS usual
    FROM sizes JOIN terms USING (lang) JOIN langs USING (lang) LEFT JOIN found USING (lang, source, term)
), by_pair AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
    GROUP BY ALL
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM pairs a JOIN pairs b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN by_pair v ON v.lang = a.lang AND v.source = a.source AND v.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - usual) * (p - usual) // usual FROM shares WHERE n > 0 AND p > usual
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200
