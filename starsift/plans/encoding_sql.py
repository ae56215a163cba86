"""DuckDB reference queries for the jobs in :mod:`starsift.plans.encoding`."""

from starsift.plans.shared_sql import PREPARED_REVIEWS, lowercase, with_processed_text


def _words(table: str, key: str, text_col: str) -> str:
    """Build a subquery that tokenizes each review into ``key, word, place`` rows."""
    word_pattern = r"[^\t\n -&(-/:-@\[-`{-~]+"
    return f"""(
        select {key}, unnest(cut) as word, generate_subscripts(cut, 1) as place
        from (select {key}, regexp_extract_all({lowercase(text_col)}, '{word_pattern}') as cut from {table}))"""


def _word_index(table: str, text_col: str) -> str:
    return f"""(
        select word, (row_number() over (order by count(*) desc, word))::int as word_id,
               count(*) as occurrences
        from {_words(table, "review_id", text_col)} group by word)"""


def _sequences(table: str, key: str, text_col: str, word_index: str) -> str:
    return f"""(
        select {key},
               array_to_string(
                   (repeat([0], 100) || coalesce(list(word_id order by place)
                                                 filter (word_id < 10000), []))[-100:],
                   ' ') as word_ids,
               (count(*) filter (word_id < 10000))::int as known_words,
               (count(word) - known_words)::int as unknown_words
        from {table} left join {_words(table, key, text_col)} using ({key})
             left join {word_index} using (word)
        group by {key})"""


def _targets(table: str, label: str) -> str:
    return f"""(
        select true_label, label_id,
               if(classes > 2,
                  repeat('0 ', label_id) || '1' || repeat(' 0', classes - label_id - 1),
                  label_id::varchar) as target
        from (select {label} as true_label, count(*) over () as classes,
                     (row_number() over (order by {label}) - 1)::int as label_id
              from {table} where {label} is not null group by {label}))"""


_INDEX = _word_index("product_reviews", "review_text")

WORD_INDEX = f"select * from {_INDEX} where word_id < 10000"

PADDED_SEQUENCES = "select * from " + _sequences(
    "product_reviews", "review_id", "review_text", _INDEX
)

VOCABULARY_COVERAGE = f"""
    with numbered as materialized (
        select audit_id, word, word_id
        from audited_reviews
             left join {_words("audited_reviews", "audit_id", "review_text")} using (audit_id)
             left join {_INDEX} using (word))""" + " union all ".join(
    f"""
    select {size} as max_words, coalesce(sum(words), 0)::bigint as total_words,
           coalesce(sum(known), 0)::bigint as known_words,
           known_words / greatest(total_words, 1) as coverage,
           count(*) filter (known = 0) as empty_reviews,
           count(*) filter (known > 100) as truncated_reviews
    from (select count(word) as words, count(*) filter (word_id < {size}) as known
          from numbered group by audit_id)""" for size in (100, 1_000, 10_000, 100_000)
)

ENCODED_LABELS = f"""
    select audit_id, true_label, label_id, target
    from audited_reviews join {_targets("audited_reviews", "true_label")} using (true_label)"""

MODEL_INPUTS = f"""
    with fitted as materialized (select * from {PREPARED_REVIEWS}),
    held_out as materialized (select * from {with_processed_text("audited_reviews", "audit_id")}),
    fitted_index as (select * from {_word_index("fitted", "processed_text")})
    select audit_id, label_id, word_ids, target
    from audited_reviews
         join {_targets("fitted", "sentiment")} using (true_label)
         join {_sequences("held_out", "audit_id", "processed_text", "fitted_index")}
              using (audit_id)"""
