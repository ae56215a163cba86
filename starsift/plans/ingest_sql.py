"""DuckDB reference queries for the jobs in :mod:`starsift.plans.ingest`."""

from starsift.plans.shared_sql import (
    LABELLED_REVIEWS,
    MARKERS,
    clean_text,
    with_rating_labels,
    split_on_whitespace,
)


def _field(column_name: str) -> str:
    value_expr = f"fields[list_position(header, '{column_name}')]"
    return f"if({value_expr} in ({MARKERS}), null, {value_expr})"


LOADED_REVIEWS = rf"""
    with files as (
        select file_id, list_transform(
            regexp_extract_all(ltrim(content, chr(65279)), '("[^"]*"|[^"\r\n])+'),
            lambda line: list_transform(
                regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
                lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f))) as lines
        from review_files),
    records as (select file_id, lines[1] as header, unnest(lines[2:]) as fields from files)
    select file_id, {_field("reviews.title")} as review_title,
           {_field("reviews.text")} as review_text, {_field("reviews.rating")} as review_rating,
           {_field("categories")} as categories
    from records
    where list_has_all(header, ['reviews.title', 'reviews.text', 'reviews.rating'])
      and len(fields) <= len(header)"""

EXPORTED_REVIEWS = """
    select review_id, nullif(review_title, '') as review_title,
           nullif(review_text, '') as review_text, nullif(review_rating, '') as review_rating,
           nullif(categories, '') as categories
    from product_reviews"""

LATEST_EVENTS = f"""(
    select * from {with_rating_labels("review_feed")}
    qualify row_number() over (
        partition by review_id order by changed_at desc nulls last, event_id desc) = 1)"""

MERGED_REVIEWS = f"""
    select review_id, product_id, review_title, review_text, review_rating, sentiment,
           event_id as last_event_id
    from {LATEST_EVENTS} where change_kind <> 'delete'
    union all
    select review_id, product_id, review_title, review_text, review_rating, sentiment, null
    from {LABELLED_REVIEWS} where review_id not in (select review_id from review_feed)"""

FIELD_AUDIT = " union all ".join(
    f"""
    select '{field}' as field, count(*) filter (verdict = 1) as "nulls",
           count(*) filter (verdict = 2) as markers, count(*) filter (verdict = 3) as blanks,
           count(*) filter (verdict = 4) as unusable, count(*) filter (verdict = 5) as usable,
           coalesce(max(length({field})), 0)::int as max_length
    from (select {field},
                 case when {field} is null then 1 when {field} in ({MARKERS}) then 2
                      when len({split_on_whitespace(field)}) = 0 then 3 when {is_invalid_expr} then 4 else 5
                 end as verdict
          from {LABELLED_REVIEWS})"""
    for field, is_invalid_expr in {
        "review_title": "false",
        "review_text": f"{clean_text('review_text')} = ''",
        "review_rating": "rating is null",
        "categories": "false",
    }.items()
)
