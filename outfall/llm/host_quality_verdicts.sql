WITH texts AS (
    SELECT doc_id, nullif(lower(trim(source)), '') AS host, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
covered AS (
    SELECT DISTINCT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
),
measured AS (
    SELECT doc_id, host, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(*) FROM covered WHERE covered.doc_id = texts.doc_id) AS n_repeat_words, len(lines) AS n_lines
    FROM texts
),
checked AS (
    SELECT *, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * n_lines
               OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS failed
    FROM measured
),
hosts AS (SELECT host, count(*) AS n, count_if(failed) AS failures FROM checked WHERE host IS NOT NULL GROUP BY host),
moments AS (
    SELECT count(*) AS k, sum(n) AS total, sum(failures) / sum(n) AS mean,
           sum(n * n) / sum(n) AS usual_size, sum(failures * failures / n) - pow(sum(failures), 2) / sum(n) AS spread
    FROM hosts
),
prior AS (
    SELECT mean, (spread / (mean * (1 - mean)) - (k - 1)) / (total - usual_size - (k - 1)) AS correlation,
           CASE WHEN k > 1 AND k < total AND mean > 0 AND mean < 1
                THEN greatest(2, 1 / greatest(correlation, 1 / 10001) - 1) ELSE 2 END AS strength
    FROM moments
),
rates AS (SELECT host, (failures + mean * strength) / (n + strength) AS rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(rate <= 0.5, true) AS kept,
       host, rate AS host_failure_rate, coalesce(rate <= 0.5, true) AS host_kept
FROM checked LEFT JOIN rates USING (host)
