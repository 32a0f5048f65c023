"""DuckDB reference implementations of two of the queries. Used only in tests."""

EXACT_DUPLICATE_GROUPS = """
WITH texts AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY text)
"""

HOST_RULE_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, len(lines) AS n_lines, host
    FROM texts LEFT JOIN covered USING (doc_id)
), ruled AS (
    SELECT *, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           base_failed OR 10 * n_symbols > n_words OR 2 * n_dup_lines > n_lines
               OR word_chars < 3 * n_words OR word_chars > 10 * n_words AS failed
    FROM measured
), hosts AS (
    SELECT host, count(*) AS n, avg(failed::int) AS rate FROM ruled WHERE host IS NOT NULL
    GROUP BY host
), prior AS (
    SELECT avg(rate) AS mean, mean * (1 - mean) AS spread,
           coalesce(var_samp(rate), 0) - spread * avg(1 / n) AS excess,
           if(excess > 0, least(greatest(spread * (1 - avg(1 / n)) / excess - 1, 2), 1000), 1000)
               AS strength
    FROM hosts
), shrunk AS (
    SELECT host, round((rate * n + mean * strength) / (n + strength), 9) AS rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT CASE WHEN rate > 0.5 THEN true WHEN rate <= 0.1 THEN base_failed ELSE failed END AS kept,
       host, rate AS host_failure_rate,
       CASE WHEN rate > 0.5 THEN 'BLOCKED' WHEN rate <= 0.1 THEN 'TRUSTED' ELSE 'WATCHED' END
           AS host_verdict
FROM ruled LEFT JOIN shrunk USING (host)
"""
