"""DuckDB reference queries for the corpus reports that can be expressed in SQL, used for comparison in tests."""

import string

from procurelens.llm.queries import URL_RULES

_SPACE = r"\x20\x09-\x0D"


def _ascii_lower(text: str) -> str:
    return f"translate(coalesce({text}, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_ascii_lower("text")}, '[^{_SPACE}]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[start : start + 2] FOR start IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
members AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))),
reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT target, origin FROM reached JOIN links ON source = doc_id)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

REPEATED_PASSAGES_SQL = f"""
WITH
texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^{_SPACE}]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM words),
judged AS (SELECT *, len(ahead) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS is_later FROM windows),
marked AS (SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS cut FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[{_SPACE}]+', ' ', 'g') AS normalised FROM documents)
WINDOW copies AS (PARTITION BY normalised)"""

_PLAIN_WORDS = (
    rf"regexp_extract_all({_ascii_lower('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH
texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id::TEXT AS item, {_PLAIN_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
passages AS (
    SELECT item, size, unnest([words[start : start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first_word,
           unnest([words[start : start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM passages)),
hits AS (
    SELECT doc_id, item, unnest(range(first_word, first_word + size)) AS word
    FROM windows JOIN passages USING (passage))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

# Only valid when no page is an alias of a blocked URL.
URL_VERDICTS_SQL = f"""
WITH
rules (ruling, domain, prefix) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id, regexp_extract({_ascii_lower("url")}, '://([^/?#]*)', 1) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT urls.*, domain || prefix AS rule, coalesce(ruling, 'allow') AS verdict, NULL::TEXT AS blocked_alias
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
