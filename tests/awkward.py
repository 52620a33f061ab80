"""Small edge-case tables with nulls, blanks, duplicates, ties, skewed keys and extreme values.

All data is synthetic, including the deliberately malformed CSV records.
"""

from math import inf, nan
from random import Random

from firstrung.functions.survey_answers import PROFESSIONAL
from firstrung.sources.schemas import POSTINGS
from tests.tables import to_epoch_millis, make_csv_records, update

MILLIS_PER_DAY = 86_400_000
SKEWED_JOB_ID = 7

TITLES = [
    *["Software Engineer", "Data Engineer", "SOFTWARE ENGINEER II"] * 6,
    *[
        "JavaScript Developer",
        "Senior JavaScript Developer",
        "React Native Data Engineer",
    ],
    *[
        ".NET Developer",
        "xNET Developer",
        "DÉVELOPPEUR",
        "Sales Data Engineer",
        " Nurse ",
        "nurse",
    ],
    *["Sales Java Data Engineer", "react\n😀", "react￮", "", " ", None],
]
LEVELS = [
    *["Entry level", "Mid-Senior level"] * 4,
    *[
        "Associate",
        "Internship",
        "Director",
        "Executive",
        "entry level",
        "Director ",
        "",
        "",
        None,
    ],
]
COMPANY_NAMES = [
    "Acme",
    "ACME",
    " acme ",
    "Acme ",
    "Émile",
    "😀 Staffing",
    "￮ Ltd",
    "",
    " ",
    None,
]
DESCRIPTIONS = [
    "We use React and VUE.JS, and Go.",
    "3-5 years of experience, or 2+ YEARS OF EXPERIENCE with Python",
    "123 years of experience; 2024-7 years of experience",
    '1 years of experience\r\n"12 years of experience"',
    "1-2-9 years of experience, ٣ years of experience, 04 years of experience",
    "word " * 3000 + "Django 10+ years of experience",
    "",
    None,
]
EDGE_CASE_NUMBERS = [
    None,
    0.0,
    -0.0,
    0.4,
    0.5,
    -0.5,
    2.5,
    49.4,
    49.5,
    50.0,
    -3.0,
    nan,
    inf,
    -inf,
    1e19,
]
EDGE_CASE_TIMESTAMPS = [
    *[None, nan, inf, 1e300, -0.5, -0.4, 1.7e9, to_epoch_millis("2024-03-01") - 0.5],
    *[
        to_epoch_millis("0001-01-01"),
        to_epoch_millis("0001-01-01") - 1,
        to_epoch_millis("1582-10-10"),
    ],
    *[
        to_epoch_millis("9999-12-31T23:59:59.999"),
        to_epoch_millis("9999-12-31T23:59:59.999") + 1,
    ],
]
TEXT_CELLS = [
    "",
    '""',
    "plain",
    " padded ",
    '"a, b"',
    '"say ""hi"""',
    '""""',
    "back\\slash",
    "NA",
]
NUMBER_CELLS = ["", '""', "1", "7", "-7", '"50"', "007", "9223372036854775807"]
MALFORMED_CELLS = [
    *['"open', 'in"side', '"a"b', "line\nbreak", '"line\r\nbreak"', "\r", '"5\n"'],
    *["1e3", " 5", "+5", "5.", ".5", "5.5", "NaN", "٣", "-", "9223372036854775808"],
]
SURVEY_LIST_ITEMS = [
    "Go",
    "Python",
    "React",
    "react",
    "Vue.js",
    " Django ",
    "C++",
    "Ünix",
    "NA",
    "",
    "\tGo",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table except `title_rules` and `download_blocks`."""
    rng = Random(seed)
    choice = rng.choice

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    skill_codes = ["IT", "it", "ENG", "IT;ENG", "😀", "￮", "", None]
    industries = [9, 10, -1, None]
    hours = [0, 0.25, 0.5, 0.75, 1, 1.5, 2, 30, 800, -500_000.5]
    return {
        "postings": with_duplicates([_random_posting(rng) for _ in range(900)]),
        "posting_updates": with_duplicates(
            [
                update(
                    update_id,
                    choice(hours),
                    **_random_posting(rng) | {"job_id": rng.randrange(90)},
                )
                for update_id in range(150)
            ]
            + [
                update(
                    update_id,
                    rng.randrange(60) / 10,
                    job_id=SKEWED_JOB_ID,
                    title=choice(TITLES[:2]),
                )
                for update_id in range(150, 230)
            ]
        ),
        "job_skills": with_duplicates(
            [
                {"job_id": _random_job_id(rng), "skill_abr": choice(skill_codes)}
                for _ in range(500)
            ]
        ),
        "job_industries": with_duplicates(
            [
                {"job_id": _random_job_id(rng), "industry_id": choice(industries)}
                for _ in range(400)
            ]
        ),
        "companies": [
            {
                "company_id": company_id,
                "name": choice(COMPANY_NAMES),
                "company_size": choice([1, 4, 7, None]),
            }
            for company_id in range(5, 60)
        ],
        "survey_responses": [
            _random_response(rng, response_id, year)
            for year in (2021, 2023, 2024)
            for response_id in range(150)
        ],
        "postings_csv": _random_postings_files(rng),
        "supplement_csv": _random_supplement_files(rng),
        "survey_csv": _random_survey_files(rng),
    }


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: list, probability: float = 0.2
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_job_id(rng: Random) -> int | None:
    return _maybe_edge_case(
        rng,
        rng.randrange(-5, 400),
        [SKEWED_JOB_ID, SKEWED_JOB_ID, None, 2**63 - 1],
        0.4,
    )


def _random_posting(rng: Random) -> dict:
    company_id = int(rng.expovariate(1 / 25))
    listed_millis = to_epoch_millis("2024-04-10") - int(
        rng.expovariate(1 / 40) * MILLIS_PER_DAY
    )
    expiry_millis = (
        listed_millis + rng.choice([-2, 0, 1, 29, 30, 30, 60, 61]) * MILLIS_PER_DAY
    )
    return {
        "job_id": _random_job_id(rng),
        "company_id": _maybe_edge_case(
            rng, company_id, [None, company_id + 1, -company_id], 0.1
        ),
        "company_name": _maybe_edge_case(
            rng, f"Firm {company_id}", COMPANY_NAMES, 0.5 if company_id < 9 else 0
        ),
        "title": rng.choice(TITLES),
        "formatted_experience_level": rng.choice(LEVELS),
        "formatted_work_type": rng.choice(["Full-time", "Contract", "", None]),
        "remote_allowed": _maybe_edge_case(
            rng, rng.choice([1.0, None]), EDGE_CASE_NUMBERS
        ),
        "location": rng.choice(["Here", "Here", "here", "There ", "", None]),
        "applies": _maybe_edge_case(
            rng, float(rng.randrange(130)), [*EDGE_CASE_NUMBERS, 250.0, 2.0**53]
        ),
        "views": _maybe_edge_case(
            rng, float(rng.randrange(900)), [*EDGE_CASE_NUMBERS, 9e18]
        ),
        "description": rng.choice(DESCRIPTIONS),
        "original_listed_time": _maybe_edge_case(
            rng, listed_millis, EDGE_CASE_TIMESTAMPS, 0.1
        ),
        "expiry": _maybe_edge_case(rng, expiry_millis, EDGE_CASE_TIMESTAMPS),
    }


def _random_response(rng: Random, response_id: int, year: int) -> dict:
    def random_answers() -> str | None:
        return _maybe_edge_case(
            rng, ";".join(rng.choices(SURVEY_LIST_ITEMS, k=rng.randrange(7))), [None]
        )

    experience_years = [
        "Under 1",
        "Over 50",
        "2",
        "03",
        "5",
        "6",
        "10",
        "11",
        "100",
        "4\n",
        "NA",
        "",
        None,
    ]
    return {
        "response_id": response_id,
        "survey_year": year,
        "country": rng.choice(
            ["East", "East", "West", "west", f"In {year}", "NA", "", None]
        ),
        "years_code_pro": rng.choice(experience_years[: 2 if year == 2021 else None]),
        "main_branch": _maybe_edge_case(
            rng, PROFESSIONAL, [PROFESSIONAL.lower(), "Student", None]
        ),
        "language_have_worked_with": random_answers(),
        "webframe_have_worked_with": random_answers(),
        "ai_select": rng.choice(["Yes", "Yes", "yes", "No", "Not yet", "NA", "", None]),
        "ai_sent": rng.choice(
            ["Positive", "Very positive", "Negative", "Unsure", "NA", None]
        ),
        "ai_tool_currently_using": random_answers(),
    }


def _random_csv_records(
    rng: Random, pools: list[list[str]], num_records: int
) -> list[str]:
    def random_record() -> str:
        num_cells = _maybe_edge_case(rng, len(pools), list(range(len(pools) + 3)))
        cells = [
            rng.choice(pool) for pool in [*pools, TEXT_CELLS, TEXT_CELLS][:num_cells]
        ]
        return ",".join(
            _maybe_edge_case(rng, cell, MALFORMED_CELLS, 0.4 / len(pools))
            for cell in cells
        )

    return [random_record() for _ in range(num_records)]


def _random_postings_files(rng: Random) -> list[dict]:
    timestamps = [str(to_epoch_millis(f"2024-03-0{day}")) for day in (1, 2, 9)] + [
        "",
        "9" * 400,
    ]
    pools = dict.fromkeys(POSTINGS.names, TEXT_CELLS) | {
        **dict.fromkeys(["job_id", "company_id"], NUMBER_CELLS),
        **dict.fromkeys(
            ["remote_allowed", "applies", "views"], ["", "-0", "1.0", "49.5", '"80"']
        ),
        **dict.fromkeys(["original_listed_time", "expiry"], timestamps),
        "title": ["Data Engineer", '"React, of course"', "Nurse", ""],
        "formatted_experience_level": ["Entry level", "Director", "", '""'],
    }
    records = _random_csv_records(rng, list(pools.values()), 300)
    header = ",".join(POSTINGS.names)
    long_record = '1,1,,,,,,,,,"' + 'long ""quote"" ' * 9000 + '"'
    return make_csv_records(
        {
            "postings_0.csv": [header, *records[:200], long_record],
            "postings_1.csv": [None, *records[200:250]],
            "postings_2.csv": [header, *records[250:], *[None] * 70, "8"],
            "postings_3.csv": [header, ""],
        }
    )


def _random_supplement_files(rng: Random) -> list[dict]:
    def random_file(code_pool: list[str]) -> list[str]:
        return [
            "job_id,code",
            *_random_csv_records(rng, [NUMBER_CELLS, code_pool], 100),
        ]

    company_ids = NUMBER_CELLS + [str(company_id) for company_id in range(40)]
    companies = _random_csv_records(
        rng, [TEXT_CELLS, company_ids, TEXT_CELLS, NUMBER_CELLS], 100
    )
    return make_csv_records(
        {
            "job_skills_0.csv": random_file(TEXT_CELLS),
            "job_industries_0.csv": random_file(NUMBER_CELLS),
            "companies_0.csv": random_file(TEXT_CELLS),
            "companies_1.csv": ["name,company_id,motto,company_size", *companies],
            "old_job_skills.csv": random_file(TEXT_CELLS),
        }
    )


def _random_survey_files(rng: Random) -> list[dict]:
    def random_records() -> list[str]:
        return _random_csv_records(
            rng, [TEXT_CELLS, NUMBER_CELLS, TEXT_CELLS, TEXT_CELLS], 50
        )

    return make_csv_records(
        {
            "survey_2022.csv": [
                "Country,ResponseId,MainBranch,Country",
                *random_records(),
            ],
            "survey_2023_0.csv": [
                'AISent,ResponseId,"a,""b"" 😀",AIToolCurrently Using',
                *random_records(),
            ],
            "survey_2023_1.csv": [
                "AIToolCurrently-Using,responseid,,YearsCodePro",
                *random_records(),
            ],
            "survey_2024_0.csv": ['Country,"ResponseId', *random_records()],
            "survey_2024_1.csv": [None, *random_records()],
            "survey_2024_2.csv": ["", *random_records()],
            "survey_24.csv": ["Country,ResponseId", *random_records()],
            "survey_2025.csv.bak": ["Country,ResponseId", *random_records()],
        }
    )
