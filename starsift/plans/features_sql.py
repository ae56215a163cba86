"""DuckDB reference queries for the jobs in :mod:`starsift.plans.features`."""

from starsift.functions.lexicon import NEGATIVE_WORDS, POSITIVE_WORDS
from starsift.plans import shared_sql as shared
from starsift.plans.shared_sql import (
    PREPARED_REVIEWS,
    clean_text,
    lowercase,
    quote_literals,
    split_on_whitespace,
)

_LEXICON_COLUMNS = f"""
    len(list_intersect(pieces, [{quote_literals(POSITIVE_WORDS)}]))::int as positive_word_count,
    len(list_intersect(pieces, [{quote_literals(NEGATIVE_WORDS)}]))::int as negative_word_count,
    (positive_word_count + 1) / (negative_word_count + 1) as sentiment_ratio"""


def _syntactic_columns(text_col: str, has_title_expr: str) -> str:
    return f"""
        coalesce(length({text_col}), 0)::int as text_length, len({split_on_whitespace(text_col)})::int as word_count,
        coalesce(list_avg(list_transform({split_on_whitespace(text_col)}, lambda w: length(w))), 0) as avg_word_length,
        coalesce(len(regexp_extract_all(review_text, '!')), 0)::int as exclamation_count,
        coalesce(len(regexp_extract_all(review_text, '[?]')), 0)::int as question_count,
        {has_title_expr} as has_title, if({has_title_expr}, length(review_title), 0)::int as title_length"""


def _terms(table: str, id_col: str, text_col: str) -> str:
    """Build a subquery of term counts per review, with columns ``<id_col>, term, n``."""
    return rf"""(
        select {id_col}, term, count(*) as n
        from (select {id_col}, unnest(w || list_transform(range(1, len(w)),
                                                       lambda i: w[i] || ' ' || w[i + 1])) as term
              from (select {id_col}, regexp_extract_all({lowercase(text_col)}, '[\pL\pN_]{{2,}}') as w
                    from {table}))
        group by all)"""


def _vocabulary(table: str, text_col: str) -> str:
    return f"""(
        with corpus as materialized (select review_id, {text_col} from {table})
        select term, (row_number() over (order by term) - 1)::int as term_index, occurrences,
               reviews, ln((1 + (select count(*) from corpus)) / (1 + reviews)) + 1 as idf
        from (select term, sum(n)::bigint as occurrences, count(*) as reviews
              from {_terms("corpus", "review_id", text_col)}
              group by term order by occurrences desc, term limit 5000))"""


def _weights(term_counts: str, id_col: str, vocabulary: str) -> str:
    return f"""(
        select {id_col}, term, term_index, n::int as occurrences,
               n * idf / sqrt(sum(n * idf * n * idf) over (partition by {id_col})) as weight
        from {term_counts} join {vocabulary} using (term))"""


_REVIEW_TERMS = _terms("product_reviews", "review_id", "review_text")
_VOCABULARY = _vocabulary("product_reviews", "review_text")

ALL_FEATURES = f"""
    select review_id, sentiment, {_LEXICON_COLUMNS},
           {_syntactic_columns("processed_text", "has_title")}
    from (select *, string_split({lowercase("processed_text")}, ' ') as pieces
          from {PREPARED_REVIEWS})"""

LEXICON_FEATURES = f"""
    select review_id, {_LEXICON_COLUMNS}
    from (select *, string_split({clean_text("review_text")}, ' ') as pieces from product_reviews)"""

LISTED_LEXICON_FEATURES = f"""
    with texts as materialized (
        select review_id, ' ' || {clean_text("review_text")} || ' ' as words from product_reviews),
    terms as materialized (
        select distinct ' ' || {clean_text("term")} || ' ' as phrase, polarity = 'positive' as liked
        from opinion_terms
        where phrase <> '  ' and polarity in ('positive', 'strong_negative', 'moderate_negative'))
    select review_id, (count(*) filter (liked))::int as positive_term_count,
           (count(*) filter (not liked))::int as negative_term_count,
           (positive_term_count + 1) / (negative_term_count + 1) as sentiment_ratio
    from texts left join terms on contains(words, phrase)
    group by review_id"""

SYNTACTIC_FEATURES = f"""
    select review_id, {_syntactic_columns("review_text", "coalesce(review_title, '') <> ''")}
    from product_reviews"""

NGRAM_COUNTS = f"""
    select term, len(string_split(term, ' '))::int as words, sum(n)::bigint as occurrences,
           count(*) as reviews
    from {_REVIEW_TERMS} group by term"""

TFIDF_VOCABULARY = f"select * from {_VOCABULARY}"

FIRST_FEATURE_NAMES = (
    f"select term_index + 1 as rank, * from {_VOCABULARY} where term_index < 20"
)

TFIDF_WEIGHTS = f"select * from {_weights(_REVIEW_TERMS, 'review_id', _VOCABULARY)}"

DISTINCTIVE_TERMS = f"""
    with labels as materialized (select review_id, sentiment from {shared.LABELLED_REVIEWS}),
    sizes as (
        select sentiment, count(*) as inside, sum(count(*)) over () - count(*) as outside
        from labels group by sentiment),
    sums as materialized (
        select sentiment, term, sum(weight) as total
        from ({TFIDF_WEIGHTS}) join labels using (review_id) group by all),
    means as (
        select sentiment, term, total / inside as mean_weight,
               coalesce((select sum(o.total) from sums o
                         where o.term = s.term and o.sentiment <> s.sentiment) / outside,
                        0) as other_mean_weight
        from sums s join sizes using (sentiment))
    select sentiment, term,
           (row_number() over (
                partition by sentiment
                order by round(mean_weight - other_mean_weight, 9) desc, term))::int as rank,
           mean_weight, other_mean_weight
    from means qualify rank <= 20"""

HELD_OUT_WEIGHTS = "select * exclude (occurrences) from " + _weights(
    _terms(
        shared.with_processed_text("audited_reviews", "audit_id"),
        "audit_id",
        "processed_text",
    ),
    "audit_id",
    _vocabulary(PREPARED_REVIEWS, "processed_text"),
)
