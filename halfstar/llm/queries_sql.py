"""DuckDB equivalents of the text queries that can be expressed in SQL."""

RULE_VERDICTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, nullif(lower(source), '') AS host,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER eight AS passage
    FROM placed
    WINDOW eight AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeated AS (
    SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n
    FROM repeated, range(8) steps(step) GROUP BY ALL
), checked AS (
    SELECT doc_id, host,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        concat_ws(',',
            if(n_words < 20, 'too_short', NULL),
            if(100 * n_repeat_words > 30 * n_words, 'repetitive', NULL),
            if(100 * n_symbols > 10 * word_chars, 'symbol_heavy', NULL),
            if(100 * n_dup_lines > 50 * len(lines), 'duplicate_lines', NULL)) AS failed_rules
    FROM texts LEFT JOIN covered USING (row_no)
), hosts AS (
    SELECT host, count(*) AS n_docs, count_if(failed_rules <> '') AS n_failed
    FROM checked WHERE host IS NOT NULL GROUP BY host
), totals AS (
    SELECT count(*) AS k, sum(n_docs) AS n, sum(n_failed) / sum(n_docs) AS mean,
        sum(n_docs ** 2) AS sizes, sum(n_failed ** 2 / n_docs) AS rates
    FROM hosts
), prior AS (
    SELECT mean,
        rates - n * mean ** 2 - mean * (1 - mean) * (k - 1) AS excess,
        mean * (1 - mean) * (n - sizes / n - (k - 1)) AS most,
        if(k = 1 OR excess <= 0 OR most <= 0, 'inf', greatest(most / excess - 1, 0)) AS weight
    FROM totals
), verdicts AS (
    SELECT host, mean + (n_failed - n_docs * mean) / (n_docs + weight) AS host_rate
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    failed_rules = '' AND coalesce(host_rate <= 0.5, true) AS kept,
    failed_rules, host, host_rate
FROM checked LEFT JOIN verdicts USING (host)
"""
