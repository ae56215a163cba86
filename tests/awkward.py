"""Small input tables covering edge cases. All texts, ratings and files are synthetic."""

import csv
import io
import math
from datetime import UTC, datetime, timedelta
from itertools import cycle, product

TEXTS = [
    None,
    "",
    " ",
    "\u00a0\u3000\u2028",
    "N/A",
    " N/A",
    "none",
    "<NA>",
    "!!!",
    "the and of",
    "'",
    "Great <b>LOVE</b>ly glove, 5 < 6 and 7 > 2",
    "a <b\n> c <i\u2028> d <\r> e <3 <3",
    "see http://shop.example/a?b=1!\u00a0then awww... www http",
    "ht<i>tp://fused.example gone",
    "Don't, CAN'T, won't; it's we'll they've I'm she'd dogs' rock'n'roll cannot n't 's ''s don't's",
    "isn’t café’s naïve e\u0301té İstanbul \u212aelvin ΟΔΟΣ 𝒜𝒜 ٣٣ ½½ 👍👍 ミルソカ",
    "snake_case x y 42 42's 4x4 o'clock's BOX'S",
    "tab\tcr\rvt\x0bnel\x85fs\x1cnul\x00end\r",
    ' lead, "quoted", back\\slash\\" \r\nCRLF\nLF trail ',
    "#not a comment",
    "boxes box buses bus buse glasses glass women woman cities city dishes dish quizzes s men man",
    "Not worth it: broke, junk, WASTE OF MONEY",
    "bad but good",
    "wouldn't recommend",
    "poor poor poor and overpriced?!",
    "It sucks. Super happy, super terrible.",
    "a+ (really) <3 ?!",
    "good good good",
    "good good good",
    "tie",
    "mice feet leaves",
    "very well-made handle",
    "well made",
    " ".join(f"w{i % 70} good" for i in range(130)),
    "\ufeffmarked",
    *["battery life beats Battery Life of other batteries; the screen door"] * 12,
]
TITLES = [
    None,
    "",
    " ",
    "N/A",
    "This",
    "Don't BUY <i>these</i> boxes!",
    "👍",
    "Great",
    "the",
]
RATINGS = [
    "5",
    "1",
    "3",
    "4",
    "2",
    None,
    "",
    "NaN",
    "-nan",
    " N/A",
    " ",
    " 5 ",
    "5.",
    ".5",
    "+4",
    "5e0",
    "10",
    "-1",
    "3.99",
    "2.01",
    "5d",
    "1f",
    "0x5",
    "4,5",
    "five",
    "Infinity",
    "1e999",
    "1e-999",
    "\t4\n",
    "\u00a05",
    "٥",
    "5e",
    ".",
    "4 5",
    "1_0",
]
CATEGORIES = [
    None,
    "",
    "N/A",
    "Gifts",
    "Gifts, Gifts,gifts,Gifts",
    "Toys,",
    ",",
    "N/A,Toys",
]

START = datetime(2024, 1, 31, 23, 59, 59, 999_999, tzinfo=UTC)
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)
TIMES = [
    START,
    START + TICK,
    None,
    datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    START - DAY,
]

SCORES = {
    "sequence": [
        [0.7, 0.2, 0.1],
        [0.1, 0.2, 0.7],
        [0.4, 0.4, 0.2],
        [0.0, 0.5, 0.5],
        [0.0, 0.0, 1.0],
        [0.6, 0.6, 0.9],
        [0.0, 0.0, 0.0],
        [0.3, 0.6, 0.1],
        None,
        [],
        [0.5, 0.5],
        [0.2, None, 0.8],
        [math.nan, 0.1, 0.1],
        [1.1, 0.0, 0.0],
        [0.2, 0.2, 0.2, 0.4],
        [0.05, 0.05, math.nextafter(0.9, 0)],
        [0.2, 0.7, 0.1],
    ],
    "forest": [
        [0.8, 0.1, 0.1],
        [0.1, 0.1, 0.8],
        [1 / 3] * 3,
        [0.5, 0.5, -0.0001],
        [0.0, 1.0, 0.0],
    ],
    "sequence_binary": [[0.5], [0.51], [0.0], [1.0], [0.3], [0.5, 0.5]],
    "forest_binary": [[0.5, 0.5], [0.9, 0.8], [0.1, 0.9], [1.0], [0.3, 0.7]],
    "other": [[0.2, 0.3, 0.5]],
}


def build_csv(header, records, line_terminator="\n", quoting=csv.QUOTE_MINIMAL):
    """Serialize a header and records to a CSV string."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        [header, *records]
    )
    return buffer.getvalue()


def build_tables():
    """Return the rows of every input table, keyed by table name."""
    product_ids = cycle([1, 1, 2, None, 3, 1, 4])
    reviews = list(
        zip(product_ids, cycle(CATEGORIES), cycle(TITLES), TEXTS * 3, cycle(RATINGS))
    )
    change_kinds = cycle(["new", "edit", "new", "delete", "new", "DELETE", "edit"])
    arrival_times = cycle([START + DAY, START + DAY + TICK, START - DAY])
    events = [
        (
            event_id,
            7 * (event_id % 40) + event_id % 3,
            kind,
            *review,
            changed_at,
            received_at,
        )
        for event_id, (review, kind, changed_at, received_at) in enumerate(
            zip(reviews, change_kinds, cycle(TIMES), arrival_times)
        )
    ]
    labels = product(
        ["positive", "negative", "neutral", "positive", None, "Positive", "mixed"],
        ["positive", "negative", "neutral", None, "unsure"],
    )
    audited = [
        (i, text, *pair) for i, (text, pair) in enumerate(zip(TEXTS * 3, cycle(labels)))
    ]
    scores = [
        (audit_id, model, score_vector)
        for model, score_vectors in SCORES.items()
        for audit_id, score_vector in zip(
            range(len(model), len(audited) + 5), cycle(score_vectors)
        )
    ]
    return {
        "product_reviews": [
            (7 * i, *r, t) for i, (r, t) in enumerate(zip(reviews, cycle(TIMES)))
        ],
        "review_feed": events + events[::4],
        "review_files": [
            (i, "export.csv", START, text)
            for i, text in enumerate(_build_csv_files(reviews))
        ],
        "audited_reviews": audited,
        "model_scores": scores + scores[::3],
        "stop_words": list(
            zip(["the", "and", "of", "the", "it", "do", "this", "leaves", "don't"])
        ),
        "noun_lemmas": [
            ("boxes", "box"),
            ("box", "crate"),
            ("sucks", "suck"),
            ("mice", "the"),
            ("leaves", "leaf"),
            ("batteries", "battery"),
        ],
        "opinion_terms": [
            ("good", "positive"),
            ("GOOD", "positive"),
            ("good good", "positive"),
            ("good", "moderate_negative"),
            ("love", "positive"),
            ("a+ (really)", "positive"),
            ("?!", "moderate_negative"),
            ("<3", "positive"),
            ("Well-made", "positive"),
            ("well-made handle", "positive"),
            ("junk", "strong_negative"),
            ("junk", "moderate_negative"),
            ("waste of money", "strong_negative"),
            (" it", "positive"),
            ("👍", "positive"),
            (None, "positive"),
            ("", "positive"),
            ("bad", None),
            ("poor", "Poor"),
        ],
        "token_weights": [
            ("good", -900, 0, 2500),
            ("poor", 3000, 0, -2000),
            ("tie", 0, 700, 700),
            ("box", 5, 5, 5),
            ("n't", 400, 100, -300),
            ("junk", -2000, 0, 4000),
        ],
    }


def _build_csv_files(reviews):
    header = ["categories", "reviews.title", "reviews.text", "reviews.rating"]
    records = [review[1:] for review in reviews if not (review[3] or "").endswith("\r")]
    reordered = [("x", *record[::-1], "") for record in records[90:]]
    short_header = "reviews.rating,reviews.title,reviews.text"
    return [
        build_csv(header, records[:60]),
        "\ufeff" + build_csv(header, records[40:100], "\r\n", csv.QUOTE_ALL),
        build_csv(["a,b", *header[::-1], "z"], reordered, "\r\n")[:-2],
        build_csv(header, records[:60]),
        f"\ufeff{short_header}\r\n5,t,crlf\r\n\r\n\n4,t,lf\n3,short\r\n2\n"
        "1,t,x,extra\r\n1,t,x,\n,,\n \n",
        f'{short_header}\n{short_header}\n"N/A","",NULL\n5,"a,b",c,d,e,f,g,h\n5,,"x\n\ny",,,\n""\n',
        f"{short_header}\n",
        "reviews.text,reviews.title,Reviews.Rating\ngood,t,5\n",
        "",
        None,
    ]
