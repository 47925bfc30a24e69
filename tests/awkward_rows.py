"""Edge-case rows for every rule. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import shutil
from datetime import date
from itertools import cycle
from pathlib import Path

from fundmood.schemas import TABLES
from tests.support import append_parquet_file, utc_datetime

TITLES = [
    None,
    "",
    " \t\x1c\u3000\x85",
    "\u200b",
    " [Removed]\u2009",
    "[removed]",
    "not\u00a0very\x1fGOOD, BUT...  slightly bad?? :) !!!!!",
    "GREAT GREAT",
    "GREAT 24",
    "(:( :(! ''good'' <3",
    "but but good but bad ????",
    "İSTANBUL ΟΔΟΣ Labs wins 🚀",
    "odd co, odd co and Odd-Co Two meet 雲砂",
    "Odd Co Two Three is good for Ödd Co",
    "Odd Co SECURES\u2009$1,200,0005k seed",
    "Odd Co forecloses $2.50 billions, raises $3M Series-B before seed",
    "Odd Co raises $ 5M, then closes $7.  M series e; pre-seed",
    "Odd Co raises $0.07b. Series  D",
    'quote " backslash \\ ${env} line\nbreak\rand \u2028 more',
    "𝐀pp 𝐀app <ai> green  tech machine learning",
    "good " * 3000 + "but Odd Co is bad",
]

TIMES = [
    "2024-02-29T23:59:59.999999Z",
    "2024-03-01T00:00:00Z",
    "2024-03-10T05:45:00.5+00:00",
    "2024-03-04T01:00:00+05:30",
    "1969-12-31T23:59:59.5Z",
    "2024-02-30T00:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01T00:00:00",
    "2024-03-01T00:00:00Z\n",
    "2024-03-01 00:00:00Z",
    "2024-03-01T00:00:00.1234567Z",
]

BODIES = [
    '{"articles": [{"title": "trailing text"}]} x',
    '{"articles": [{"title": "two objects"}]}{}',
    '[{"articles": [{"title": "in an array"}]}]',
    "{'articles': [{'title': 'single quotes'}]}",
    '{"articles": [{"title": "cut"}, {"title": "off',
    '{"articles": [{"title": "unclosed"}]',
    "null",
    " ",
    ' {"articles": [null, {}, {"title": "x", "source": null}, {"title": " x", "url": ""}]}\n',
    '{"unparsed": "x", "complete": false, "Articles": [{"title": "other key"}]}',
    json.dumps(
        {"articles": [{"title": title, "description": title} for title in TITLES * 2]}
    ),
]

CSV_LINES = [
    "name,sector,country_code,founded_year,funding_total_usd,seed,round_A,round_B,round_C,round_D",
    None,
    "",
    " ",
    ",,,,,,,,,",
    '"","","","","","","","","",""',
    '" Odd, ""Co"" ",Fintech," USA"," 2012.0 ","$ 1,200.50",-1,-,1.5M,1e3,.5',
    'Odd Co,Fintech,USA,20120,5.,١٢,+3,0x1,NaN,"1""0"',
    "Odd Co,\tFintech,GBR,0012,7,,,,,",
    "#back\\slash\\,null,NULL,2012.00,1,1,1,1,1,1",
    '"ends\\","""",""" """,1,1,1,1,1,1,1',
    'stray"quote,a,b,1,1,1,1,1,1,1',
    '"closed"early,a,b,1,1,1,1,1,1,1',
    ' "padded",a,b,1,1,1,1,1,1,1',
    "eleven,a,b,1,1,1,1,1,1,1,",
]

NAMES = [
    "Odd Co",
    " ODD-CO ",
    "Odd Co Two",
    "Odd Co Two, Inc.",
    "Odd Co Twö",
    "Odd Co T𝐀o",
    "Odd Co Tw",
    "Odd Co T",
    "Odd Co Tow",
    "Ödd Co",
    "İstanbul οδος labs",
    "雲砂",
    "Inc. Ltd",
    "!!!",
    "",
    None,
]


def build_edge_case_rows() -> dict[str, list[tuple]]:
    base_id = 10**12
    timestamp = utc_datetime(2024, 3, 10, 2, 30)
    urls = cycle(["https://odd.example/a", None, "", "https://odd.example/b"])
    articles = list(zip(TITLES * 5, cycle(TIMES), cycle(["Odd Wire", "", None]), urls))
    sector_countries = cycle(
        [("Fintech", "USA"), ("Fintech", "USA"), ("Aerospace", "")]
    )
    return {
        "headlines": [
            (
                base_id,
                pos,
                title,
                "learning",
                published_at,
                "2024-03-01T00:00:00+00:00",
                source,
                url,
            )
            for pos, (title, published_at, source, url) in enumerate(articles)
        ]
        * 2,
        "news_responses": [
            (base_id + n, timestamp, body) for n, body in enumerate(BODIES)
        ]
        * 2,
        "news_articles": [
            (base_id + n, "en", title, "STARTUPS", published_at, {"name": source}, url)
            for n, (title, published_at, source, url) in enumerate(articles)
        ]
        * 2,
        "headline_ratings": [
            (base_id + n, title, "positive", "Other", timestamp)
            for n, title in enumerate(TITLES)
        ],
        "startup_funding": [
            (
                base_id + n,
                name,
                *sector_country,
                2015,
                1000.005,
                None,
                -1.0,
                0.0,
                2000.0,
                None,
            )
            for n, (name, sector_country) in enumerate(zip(NAMES * 2, sector_countries))
        ],
        "funding_lines": [
            (base_id, n, timestamp, line) for n, line in enumerate(CSV_LINES, 1)
        ]
        * 2,
        "sentiment_lexicon": [
            ("${env}", "word", 1.0),
            ("\\", "word", -1.0),
            ("οδος", "word", 0.0),
        ],
        "lexicon_updates": [(base_id, "but", 1.0), (base_id + 1, "not", None)],
        "sector_crosswalk": [],
        "sector_keywords": [
            ("ODD ", "b", 0),
            ("dd c", "a", 0),
            ("🚀", "c", 0),
            (" ", "z", 9999),
        ],
        "macro_indicators": [
            ("USA", "cpi", date(2024, 2, 1), 1.0, utc_datetime(2024, 3, 1)),
            ("USA", "cpi", date(2024, 2, 1), None, utc_datetime(2024, 3, 2)),
        ],
    }


def copy_with_edge_case_rows(sample_dir: Path, data_dir: Path) -> str:
    edge_case_rows = build_edge_case_rows()
    for table in TABLES:
        append_parquet_file(data_dir, table, edge_case_rows[table])
        name = f"{table}.parquet"
        shutil.copyfile(sample_dir / name, data_dir / name / "sample.parquet")
    return str(data_dir)
