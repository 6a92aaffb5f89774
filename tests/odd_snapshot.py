"""Generate a small snapshot of edge-case rows. All posts, model replies and corrupt files are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_POST_FIELDS = {
    "fetched_at": TIMESTAMP_TYPE,
    "question_id": pa.int64(),
    "body": pa.string(),
    "score": pa.int32(),
    "created_at": TIMESTAMP_TYPE,
}
_POST_FIELDS["author"] = pa.struct(
    {"display_name": pa.string(), "reputation": pa.int32()}
)
_FILE_FIELDS = {
    "object_key": pa.string(),
    "modified_at": TIMESTAMP_TYPE,
    "content": pa.string(),
}
_LISTING_ENTRY_TYPE = pa.struct(
    {"object_key": pa.string(), "size_bytes": pa.int64(), "modified_at": TIMESTAMP_TYPE}
)
ARROW_SCHEMAS = {
    "question_posts": _POST_FIELDS
    | {"tags": pa.list_(pa.string()), "title": pa.string(), "link": pa.string()},
    "answer_posts": _POST_FIELDS | {"answer_id": pa.int64(), "is_accepted": pa.bool_()},
    "raw_files": _FILE_FIELDS,
    "stored_objects": _FILE_FIELDS,
    "listing_pages": {
        "page_id": pa.int64(),
        "listed_at": TIMESTAMP_TYPE,
        "listing_id": pa.int64(),
        "entries": pa.list_(_LISTING_ENTRY_TYPE),
    }
    | dict.fromkeys(["prefix", "page_token", "next_token"], pa.string()),
    "model_calls": {"call_id": pa.int64(), "called_at": TIMESTAMP_TYPE}
    | dict.fromkeys(["object_key", "error_kind", "reply"], pa.string())
    | dict.fromkeys(["latency_ms", "prompt_tokens", "reply_tokens"], pa.int32()),
    "destinations": {"prefix": pa.string(), "added_at": TIMESTAMP_TYPE},
    "tag_requests": {
        "request_id": pa.int64(),
        "tags": pa.list_(pa.string()),
        "match_all": pa.bool_(),
    },
}

TAGS = ["sql", "python-polars", "dbt", "c#", "c++", ".net", "007", "a b%20=é"]
IDS = [1, 2, 3, 4, 5, 10, 17, -7, 0, 2**63 - 1, -(2**63)]
NUMBERS = [None, 0, -3, 7, 2**31 - 1, -(2**31)]
# The last two values sort in opposite orders in UTF-8 and UTF-16.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "B",
    '<p>"x" &amp; \\ /</p>\r\n',
    "\0\x01\x7f\t\b\f",
    "é ```json x ```",
    "ｚ",
    "😀",
]

MALFORMED_PAGES = [
    "",
    '{"items": [{"question_id": 1, "bo',
    '{"items": []} {"items": []}',
    "{'items': []}",
    '{"items": [],}',
    '{"items": [{"score": NaN}]}',
    '{"error_id": 502, "has_more": true}',
    '{"items": null}',
    '{"items": "[]"}',
    '{"items": {}}',
    '[{"items": []}]',
    "null",
    '{"items": [1]}',
    '{"items": [{"question_id": "1"}], "has_more": true}',
    '{"items": [{"question_id": 1.0}]}',
    '{"items": [{"question_id": 9223372036854775808}]}',
    '{"items": [{"question_id": 1, "body": 5}]}',
]

EDGE_CASE_DOCUMENTS = [
    "",
    "{}",
    "[]",
    "null",
    '"text"',
    '{"title": "cut',
    '{"title": "a"}\n{"title": "b"}',
    "{'title': 'a'}",
    '{"question_id": "5", "title": 5, "question_body": [], "question": "q", "answer_id": 1.5, "link": null}',
    '{"a": {"x": 1, "y": [1.0, true, null]}, "b": 100, "c": 1, "Title": "t"}',
    '{"b": 1e2, "c": true, "a": {"y": [1, true, null], "x": 1.0}}',
    '{"nested": {"question_id": 1, "question": "", "title": "", "link": "", "answer_id": 1, "answer": ""}}',
]

# Object keys that are invalid as file paths: directory markers, empty and dot segments, file/directory conflicts, long names.
INVALID_PATH_KEYS = [
    *(
        "cleaned/elm/none/",
        "cleaned/alder//b.json",
        "cleaned/alder/../up.json",
        "/rooted.json",
        "",
        "a:%25\0.json",
    ),
    *("cleaned/fir/sql/ok.json", "cleaned/fir/sql/ok.json/b.json"),
    *(f"cleaned/fir/sql/{'n' * 295}.json", f"cleaned/fir/{'é' * 150}/{'m' * 55}.json"),
]

EDGE_CASE_REPLIES = [
    *(
        None,
        "",
        " \n",
        "{}",
        "{ }",
        " [\n] ",
        '""',
        "0",
        "-0.0",
        "0e5",
        "false",
        "null",
        "true",
        "7",
        "0.5",
        '"0"',
    ),
    *(
        "[null]",
        "[{}]",
        "NaN",
        "{'a': 1}",
        '{"a": 1,}',
        'Sure! {"a": 1}',
        '{"a": 1} Done.',
        "1,2",
        "```json\n```",
    ),
    '```JSON\n{"a": 1}\n```',
    '\xa0```\n{"a": "use ```json here``` too"}\n```\N{IDEOGRAPHIC SPACE}',
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each snapshot table as Parquet and return the directory. Omitted tables are written empty."""
    for name, fields in ARROW_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_snapshot(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    stored_objects = _generate_stored_objects(rng)
    prefixes = [
        None,
        "",
        "cleaned/",
        "cleaned/alder",
        "cleaned/alder/sql/",
        "cleaned/alder/sql/",
        "cleaned/alde_/%/",
    ]
    prefixes += [
        "cleaned/Alder/",
        "cleaned/elm/one/",
        "cleaned/elm/none/",
        "cleaned/alder/.net/",
        "cleaned//",
        "../",
        "t",
    ]
    tag_lists = [
        None,
        [],
        [None],
        ["sql"],
        ["sql", "dbt", "sql"],
        ["sql", None],
        ["SQL"],
        ["unknown", "dbt"],
    ]
    requests = [
        (tags, match_all) for tags in tag_lists for match_all in (True, False, None)
    ]
    tables = {
        **_generate_fetched_posts(rng),
        "raw_files": _generate_raw_files(rng),
        "stored_objects": stored_objects,
        "listing_pages": _generate_listing_pages(rng, stored_objects),
        "model_calls": _generate_model_calls(rng, stored_objects),
        "destinations": [{"prefix": prefix} for prefix in prefixes],
        "tag_requests": [
            {"request_id": n, "tags": tags, "match_all": flag}
            for n, (tags, flag) in enumerate(requests)
        ],
    }
    return write_tables(output_dir, tables)


def _generate_timestamps(rng: random.Random, count: int) -> list[datetime]:
    """Return distinct timestamps at and around 2024-06-01 UTC, the cutoff between loads."""
    offsets = rng.sample(
        [-(86_400 * 10**6), -1_800 * 10**6, -1, 0, 1, 3_600 * 10**6, 70_000 * 10**6],
        count,
    )
    return [
        datetime(2024, 6, 1, tzinfo=UTC) + timedelta(microseconds=offset)
        for offset in offsets
    ]


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def _files(rng: random.Random, contents: dict[str, str]) -> list[dict]:
    return [
        {
            "object_key": key,
            "modified_at": _generate_timestamps(rng, 1)[0],
            "content": text,
        }
        for key, text in contents.items()
    ]


def _generate_fetched_posts(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice

    def generate_versions() -> list[dict]:
        return [
            {
                "fetched_at": fetched_at,
                "body": choice(TEXTS),
                "score": choice(NUMBERS),
                "author": choice(
                    [
                        None,
                        {"display_name": choice(TEXTS), "reputation": choice(NUMBERS)},
                    ]
                ),
                "created_at": choice([None, fetched_at]),
            }
            for fetched_at in _generate_timestamps(rng, rng.randint(1, 3))
        ]

    tag_lists = [
        None,
        [],
        [None],
        ["sql"],
        ["dbt"],
        ["sql", "sql", "dbt"],
        ["SQL", " sql"],
        ["pyspark", None, ""],
    ]
    questions = [
        version
        | {
            "question_id": question_id,
            "tags": choice(tag_lists),
            "title": choice(TEXTS),
            "link": choice(TEXTS),
        }
        for question_id in IDS
        for version in generate_versions()
    ]
    answers = [
        version
        | {
            "answer_id": n,
            "question_id": choice([*IDS, 1, 1, None, 404]),
            "is_accepted": choice([True, False, None]),
        }
        for n in range(-3, 40)
        for version in generate_versions()
    ]
    questions.append(generate_versions()[0] | {"question_id": 99, "tags": ["docker"]})
    answers.append(generate_versions()[0] | {"question_id": 99, "answer_id": 99})
    return {
        "question_posts": _shuffle_with_duplicates(rng, questions),
        "answer_posts": _shuffle_with_duplicates(rng, answers),
    }


def _generate_raw_files(rng: random.Random) -> list[dict]:
    choice = rng.choice

    def generate_item(kind: str) -> dict | None:
        fields = {
            "question_id": choice([*IDS, 1, 1, None]),
            "body": choice(TEXTS),
            "extra": choice([1, 1.5, "1", [], {}, True]),
        }
        if kind == "questions":
            fields |= {
                "title": choice(TEXTS),
                "link": choice(TEXTS),
                "answer_id": "not declared here",
            }
        else:
            fields |= {
                "answer_id": choice([*IDS, None]),
                "title": ["not declared here"],
            }
        if rng.random() < 0.1:
            return None
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    contents = {}
    for tag in TAGS:
        for kind in ("questions", "answers"):
            items = [generate_item(kind) for _ in range(12)]
            for page_suffix in rng.sample(
                ["", "-1", "-00001", "-3", "-999999999999999999"], 3
            ):
                envelope = {
                    "items": rng.choices(items, k=choice([0, 6, 9])),
                    "has_more": choice([True, False, "true", 1]),
                }
                text = json.dumps(
                    envelope,
                    indent=choice([None, 2]),
                    ensure_ascii=choice([True, False]),
                )
                contents[f"input/{tag}/{kind}{page_suffix}.json"] = text
    contents |= {
        f"input/sql/answers-{10 + n}.json": text
        for n, text in enumerate(MALFORMED_PAGES)
    }
    contents |= {
        "input/docker/questions.json": '{"items": [{"question_id": 1}]}',
        "input/hollow/answers-2.json": "",
    }
    non_page_keys = [
        "sql/questions.json.bak",
        "sql/Questions.json",
        "sql/old/answers.json",
        "questions.json",
    ]
    non_page_keys += [
        "sql/answers-.json",
        f"sql/answers-{'1' * 19}.json",
        "sql/answers.json\n",
        "sql/answers-٣.json",
    ]
    non_page_keys += ["sql/", "sql//answers.json", "docker/questions.json/answers.json"]
    edge_case_tag_keys = [
        f"{tag}/{kind}.json"
        for tag in ("..", "t" * 300)
        for kind in ("questions", "answers")
    ]
    contents |= {
        f"input/{name}": '{"items": [{"question_id": 1, "answer_id": 77}]}'
        for name in non_page_keys + edge_case_tag_keys
    }
    return _files(rng, contents)


def _generate_document(rng: random.Random, indent: int) -> str:
    schemas = [
        ["question_id", "title", "question_body", "answer_body"],
        ["answer_body", "title", "question_body"],
        ["question_id", "question", "title", "link", "answer_id", "answer"],
    ]
    record = {
        name: rng.choice([*IDS, None] if name.endswith("_id") else TEXTS)
        for name in rng.choice(schemas)
    }
    text = json.dumps(
        record,
        indent=rng.choice([indent, indent, None]),
        ensure_ascii=rng.random() < 0.8,
    )
    return rng.choice([text, text, text, text + "\n", rng.choice(EDGE_CASE_DOCUMENTS)])


def _generate_stored_objects(rng: random.Random) -> list[dict]:
    prefixes = [
        "alder/sql",
        "alder/.net",
        "alder/007",
        "alder2/c#",
        "alder/sql/old.json",
        "birch/a b%20=é",
    ]
    names = [
        *(f"qa_pair_{n}.json" for n in (1, 2, 3, -7, "01", "x")),
        "x.json.json",
        "y_injected.json",
        ".hidden.json",
    ]
    source_keys = [f"cleaned/{prefix}/{name}" for prefix in prefixes for name in names]
    source_keys += ["top.json", "cleaned/shallow.json", "cleaned/alder/shallow.json"]
    contents = {key: _generate_document(rng, 4) for key in source_keys}
    contents |= {
        key.replace(".json", "_better_response.json"): _generate_document(rng, 2)
        for key in rng.sample(source_keys, 20)
    }
    for n, text in enumerate(EDGE_CASE_DOCUMENTS):
        contents[f"cleaned/fir/dbt/{n}.json"] = contents[
            f"cleaned/fir/sql/{n}.json"
        ] = text
        contents[f"cleaned/fir/dbt/{n}_better_response.json"] = EDGE_CASE_DOCUMENTS[
            n - 1
        ]
    contents |= {
        f"cleaned/{prefixes[n % 2]}/pair_{n}.json": rng.choice(["", "{}", "{ }"])
        for n in range(12)
    }
    contents |= {
        "pair_1.json": "{}",
        "pair_2.json": "{}",
        "cleaned/elm/one/a.json": _generate_document(rng, 4),
    }
    non_source_keys = [
        "elm/none/_SUCCESS",
        "elm/none/a.JSON",
        "alder/sql/gone_better_response.json",
    ]
    contents |= {
        f"cleaned/{name}": ""
        for name in [*non_source_keys, "alder/sql/qa_pair_1_better_response.json.bak"]
    }
    contents |= {
        key: '{"question_id": 1, "title": "t"}' if key.endswith(".json") else ""
        for key in INVALID_PATH_KEYS
    }
    return _files(rng, contents)


def _generate_listing_pages(
    rng: random.Random, stored_objects: list[dict]
) -> list[dict]:
    choice = rng.choice

    def generate_entry() -> dict | None:
        obj = choice(stored_objects)
        size_bytes = len(obj["content"].encode())
        modified_at = obj["modified_at"]
        key = choice(
            [obj["object_key"]] * 9
            + [None, "", "cleaned/elm/none/", "cleaned//gone.json"]
        )
        entry = {
            "object_key": key,
            "size_bytes": choice([size_bytes, size_bytes, 1, None]),
        }
        return choice(
            [
                entry
                | {
                    "modified_at": choice(
                        [modified_at, modified_at, None, *_generate_timestamps(rng, 1)]
                    )
                }
            ]
            * 9
            + [None]
        )

    tokens = [None, "", *"abcdefg"]
    page_links = [
        (listing_id, choice(tokens), choice(tokens))
        for listing_id in range(8)
        for _ in range(2 + listing_id)
    ]
    page_links += [
        (8, None, "0"),
        *((8, str(n), str(n + 1)) for n in range(9)),
        (8, "9", None),
    ]
    pages = [
        {
            "page_id": page_id,
            "listed_at": _generate_timestamps(rng, 1)[0],
            "listing_id": listing_id,
            "prefix": "cleaned/",
            "page_token": page_token,
            "next_token": next_token,
            "entries": choice([None, [], *[[generate_entry() for _ in range(8)]] * 4]),
        }
        for page_id, (listing_id, page_token, next_token) in enumerate(page_links)
    ]
    return _shuffle_with_duplicates(rng, pages)


def _generate_model_calls(rng: random.Random, stored_objects: list[dict]) -> list[dict]:
    choice = rng.choice
    error_distributions = [
        [None],
        [None, "rate_limit", "api_error"],
        [None, "RATE_LIMIT", ""],
        [None] + ["rate_limit"] * 12,
    ]
    outcomes = [
        (obj["object_key"], error_kind)
        for obj in stored_objects
        for error_kind in rng.choices(
            choice(error_distributions), k=choice([0, 1, 3, 8])
        )
    ]
    calls = [
        {
            "call_id": call_id,
            "called_at": _generate_timestamps(rng, 1)[0],
            "object_key": key,
            "error_kind": error_kind,
            "reply": choice(
                [
                    choice(EDGE_CASE_REPLIES),
                    _generate_document(rng, 1),
                    f"```json\n{_generate_document(rng, 1)}\n```",
                ]
            ),
        }
        | {
            name: choice(NUMBERS)
            for name in ("latency_ms", "prompt_tokens", "reply_tokens")
        }
        for call_id, (key, error_kind) in enumerate(rng.sample(outcomes, len(outcomes)))
    ]
    return _shuffle_with_duplicates(rng, calls)
