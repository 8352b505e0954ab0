"""Naive DuckDB reference queries for the corpus jobs, covering the results that can be expressed in SQL."""

# Lower-cases ASCII A-Z only.
_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT = _ASCII_LOWER.format("coalesce(text, '')")

BENCHMARK_CONTAMINATION = rf"""
with docs as (
    select doc_id, regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words from documents
), items as (
    select item_id::varchar as item, regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from benchmark
), windows as (
    select item, least(len(words), 10) as width,
        unnest([array_to_string(words[i:i + 9], ' ') for i in range(1, greatest(len(words) - 9, 1) + 1)]) as phrase
    from items where len(words) > 0
), passages as (
    select doc_id, width, unnest(range(1, len(words) - width + 2)) as first_word,
        unnest([array_to_string(words[i:i + width - 1], ' ') for i in range(1, len(words) - width + 2)]) as phrase
    from docs, (select distinct width from windows) as widths
), hits as (
    select doc_id, item, unnest(range(first_word, first_word + width)) as word
    from passages join windows using (width, phrase)
), found as (
    select doc_id, count(distinct word) as n_hit, list_sort(list(distinct item)) as items from hits group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(len(items), 0) as n_items,
    sha256(coalesce(array_to_string(items, ','), '')) as items_sha256, found.n_hit is not null as contaminated
from docs left join found using (doc_id)
"""

JACCARD_CLASSES = rf"""
with recursive docs as (
    select doc_id, regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+') as words from documents
), shingles as (
    select distinct doc_id, shingle from (
        select doc_id,
            unnest([array_to_string(words[i:i + 4], ' ') for i in range(1, greatest(len(words) - 4, 1) + 1)]) as shingle
        from docs where len(words) > 0
    ) as listed
), sizes as (
    select doc_id, count(*) as n from shingles group by doc_id
), shared as (
    select a.doc_id as a, b.doc_id as b, count(*) as n
    from shingles as a join shingles as b on a.shingle = b.shingle group by a.doc_id, b.doc_id
), links as (
    select a, b from shared join sizes as x on x.doc_id = a join sizes as y on y.doc_id = b
    where 100 * shared.n >= 75 * (x.n + y.n - shared.n)
), reached as (
    select a, b from links union select reached.a, links.b from reached join links on reached.b = links.a
)
select doc_id, coalesce(n, 0) as n_shingles, coalesce(root, doc_id) as component_id
from docs left join sizes using (doc_id)
left join (select a as doc_id, min(b) as root from reached group by a) as roots using (doc_id)
"""

# Each page's host and path, with the longest matching rule and its verdict, if any.
URL_RULE_MATCHES = f"""
with rules(verdict, rule_host, rule_path) as (
    values ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parsed as (
    select page_id, {_ASCII_LOWER.format("coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")} as host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') as path
    from pages
)
select page_id, host, path, max_by(rule_host || rule_path, len(rule_host || rule_path)) as rule,
    max_by(verdict, len(rule_host || rule_path)) as verdict
from parsed left join rules on ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)
group by page_id, host, path
"""
