WITH texts AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS text FROM documents
), split AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
), signals AS (
    SELECT doc_id, host, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id)
), failed AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'few_words' END,
        CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repeated_words' END,
        CASE WHEN n_symbols > 0.1::DOUBLE * n_words THEN 'symbols' END,
        CASE WHEN n_dup_lines > 0.3::DOUBLE * n_lines THEN 'duplicate_lines' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'word_length' END) AS failed_rules
    FROM signals
), hosts AS (
    SELECT host, count(*)::DOUBLE AS n, count_if(failed_rules <> '')::DOUBLE AS failures,
        sum(count_if(failed_rules <> '')) OVER () / sum(count(*)) OVER () AS mean
    FROM failed WHERE host IS NOT NULL GROUP BY host
), scatter AS (
    SELECT *, (sum(n * pow(failures / n - mean, 2)) OVER () / nullif(mean * (1 - mean), 0) - (count(*) OVER () - 1))
        / nullif(sum(n) OVER () - sum(n * n) OVER () / sum(n) OVER () - (count(*) OVER () - 1), 0) AS correlation
    FROM hosts
), fitted AS (
    SELECT *, CASE WHEN correlation > 0 THEN least(greatest(1 / correlation - 1, 5), 1000) ELSE 1000 END AS strength
    FROM scatter
), rates AS (
    SELECT host, (failures + mean * strength) / (n + strength) AS host_failure_rate FROM fitted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
    failed_rules, host, host_failure_rate, coalesce(host_failure_rate > 0.5, false) AS host_rejected
FROM failed LEFT JOIN rates USING (host)
