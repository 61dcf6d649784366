"""Small input tables in which nearly every row is an edge case. All text is synthetic and deliberately corrupted."""

import csv
import io
import random
from datetime import date, datetime, timedelta

BOM = "\N{BYTE ORDER MARK}"
NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE = "\N{IDEOGRAPHIC SPACE}"

MISSING_VALUES = [None, "", " ", "N/A", "NULL", "nan", "None", " NA ", "none", WIDE]
WHITESPACE_PADDING = [
    " ",
    "\t",
    "\r\n",
    NO_BREAK,
    WIDE,
    "\N{NARROW NO-BREAK SPACE}",
    "\x85",
]
EDGE_CASE_IDS = [
    "2.5",
    "3.5",
    "-4",
    "1e1",
    "ACCT-7",
    "5.00",
    "9223372036854775807",
    "9223372036854775808",
    "+6",
]
EDGE_CASE_DATES = [
    "2024-02-30",
    "13/1/2024",
    "2024-1-5",
    "2024-03-10 02:30:00",
    "2024-03-09T24:00:00",
    "2024-03-09 10:00",
    "2024-03-09T23:59:59",
    "02/29/2024",
    "2/29/2023",
    "2023-06-30",
    "pending",
]
EDGE_CASE_AMOUNTS = [
    "$1,234.50",
    "-$12",
    "1.2E+02",
    "0",
    "-0.0",
    "0.004",
    "-0.000000005",
    "(5)",
    "1d",
    "inf",
    "$",
    "5.",
    ".5",
    "1 000",
    "99999999999999999999.99",
    "100000000000000000000",
]
MEMOS = [
    "Base",
    "Base",
    "Base",
    "base",
    "Bonus",
    'say "hi", twice',
    "a|b",
    "back\\slash\\",
    "two\nlines",
    "é再",
]
NAMES = [
    "Alder Body",
    "alder body",
    "Alder Bodi",
    "Alder Bod",
    "Birch Auto",
    "Bírch Auto",
    "Cedar",
    "板金",
]
STATES = ["TX", "tx", "OH", "OH", " OH"]
MONTHS = ["2023-11", "2023-12", "2024-01", "2024-03", "2024-04", "2024-05"]


class _RowGenerator(random.Random):
    def spoil(self, valid_value: str, edge_cases=(), rate: float = 0.06) -> str | None:
        draw = self.random()
        if draw < rate:
            return self.choice(MISSING_VALUES)
        if draw < 2 * rate:
            return (
                self.choice(WHITESPACE_PADDING)
                + valid_value
                + self.choice(WHITESPACE_PADDING)
            )
        return (
            self.choice(edge_cases) if edge_cases and draw < 3 * rate else valid_value
        )

    def maybe(self, value, null_rate: float = 0.06):
        return None if self.random() < null_rate else value

    def hot(self, max_id: int) -> int:
        return 1 if self.random() < 0.35 else self.randint(2, max_id)

    def spelled_id(self, number: int) -> str | None:
        return self.spoil(
            self.choice(["{}", "{}", "{}", "{}.0", "00{}"]).format(number),
            EDGE_CASE_IDS,
        )

    def arrival(self) -> datetime:
        return datetime(2024, 1, 1) + timedelta(hours=12 * self.randint(0, 340))

    def rebate_cells(self) -> list:
        partner_id = self.hot(7)
        day = date.fromisoformat(
            f"{self.choice(MONTHS[: 10 - partner_id])}-{self.randint(1, 28):02}"
        )
        formatted_date = self.choice(
            [f"{day}", f"{day}T09:15:00", f"{day.month}/{day.day}/{day.year}"]
        )
        gross = round(self.lognormvariate(5, 1.5), 2)
        return [
            self.spoil(f"T{self.randint(1, 900)}"),
            self.spelled_id(self.hot(70)),
            self.spelled_id(partner_id),
            self.spoil(formatted_date, EDGE_CASE_DATES),
            self.spoil(self.choice(MEMOS)),
            self.spoil(
                f"{gross * self.choice([0.05, 0.05, 0.1, -0.05]):.2f}",
                EDGE_CASE_AMOUNTS,
            ),
            self.spoil(formatted_date, EDGE_CASE_DATES),
            self.spoil(f"{gross}", EDGE_CASE_AMOUNTS),
        ]

    def shop_cells(self) -> list:
        return [
            self.spelled_id(self.randint(1, 80)),
            self.spoil(self.choice(NAMES) + self.choice(["", "", " 2", " Ltd"])),
            self.maybe(self.spelled_id(self.randint(1, 90)), 0.2),
            self.spoil(self.choice(STATES)),
            self.spoil(self.choice("11112358"), ["gold", "2.0"]),
        ]

    def partner_cells(self) -> list:
        return [
            self.spelled_id(self.randint(1, 6)),
            self.spoil(self.choice(NAMES)),
            self.spoil("Service"),
        ]

    def delivery(self) -> tuple[str, str]:
        feed_type, make_row, headers = self.choice(
            [
                (
                    "rebate",
                    self.rebate_cells,
                    "TransactionID|Affiliate ID|partner-id|TranDate;transaction_date|Memo;Amount;PONumber"
                    "|NetAmount;net - amt;Amount|Rebate Date;Line2Code|GROSSSALES; Total Sales ",
                ),
                (
                    "affiliate",
                    self.shop_cells,
                    "ID;AffiliateID|Name;CompanyName;Motto|Parent;Note|State;id|sponsor-tier;Name",
                ),
                (
                    "partner",
                    self.partner_cells,
                    'partnerId|Name;PARTNERNAME;a,"b"|PartnerType;',
                ),
                ("other", self.partner_cells, "ID|Name|Amount"),
            ]
        )
        rows = [[self.choice(aliases.split(";")) for aliases in headers.split("|")]]
        rows += [make_row() for _ in range(self.randint(0, 12))]
        column_order = self.sample(range(len(rows[0])), len(rows[0]))
        line_ending = self.choice(["\n", "\r\n"])
        body = self.choice(["", "", BOM, line_ending])
        for row_number, cells in enumerate(rows):
            cells = [cells[index] for index in column_order]
            if row_number and self.random() < 0.15:
                cells = self.choice([cells[1:], [*cells, "extra"], []])
            record = io.StringIO()
            csv.writer(record).writerow(cells)
            body += record.getvalue().removesuffix("\r\n") + line_ending
        return feed_type, (
            body[: self.randint(0, len(body))] if self.random() < 0.2 else body
        )

    def source_rebate(self) -> list:
        amounts = [
            "10",
            "10.004",
            "25.5",
            "0",
            "0.004",
            "0.005",
            "-0.005",
            "-3",
            f"{self.random() * 500:.8f}",
        ]
        return [
            self.maybe(f"T{self.hot(300)}"),
            self.maybe(self.hot(110)),
            self.maybe(self.hot(14)),
            self.maybe(
                date(2023, 10, 1)
                + timedelta(days=self.choice([0, 30, 61, self.randint(0, 240)]))
            ),
            self.maybe(self.choice([*MEMOS, "", " Base"])),
            self.maybe(self.choice(amounts)),
        ]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list]:
    generator = _RowGenerator(seed)
    lines = [generator.rebate_cells() for _ in range(1200)] + [
        [None] * 8,
        [None, "3", *[None] * 6],
    ]
    lines += generator.choices(lines, k=150) + lines[:1] * 400
    files = [generator.delivery() for _ in range(90)]
    files += generator.choices(files, k=12) + [
        ("partner", files[0][1]),
        ("rebate", None),
        ("rebate", f"{BOM}\r\n"),
    ]
    files += [
        ("rebate", 'Memo,Amount\n"a"b,1\n'),
        ("rebate", 'Memo,Amount\na"b,1\n"",2\n""\n \n"c'),
    ]
    files += [("rebate", 'Memo,Amount\na"b,1\n"",2\n""\n \nx\ry,3\r')]
    loads = [generator.source_rebate() for _ in range(1200)] + [[None] * 6]
    loads += generator.choices(loads, k=150) + loads[:1] * 400
    affiliates = [
        [
            generator.maybe(generator.randint(1, 120)),
            name,
            generator.maybe(900, 0.5),
            state,
            tier,
        ]
        for _, name, _, state, tier in (generator.shop_cells() for _ in range(110))
    ]
    partners = [
        [generator.maybe(generator.randint(1, 13)), *generator.partner_cells()[1:]]
        for _ in range(24)
    ]
    return {
        "bronze_rebates": [[*cells, generator.arrival()] for cells in lines],
        "bronze_affiliates": [
            [number, *generator.shop_cells()]
            for number in generator.sample(range(1, 500), 160)
        ],
        "bronze_partners": [
            [number, *generator.partner_cells()]
            for number in generator.sample(range(1, 99), 22)
        ],
        "feed_files": [
            [
                number,
                feed_type,
                "feed.csv",
                datetime(2024, generator.randint(1, 5), 1),
                body,
            ]
            for number, (feed_type, body) in enumerate(files)
        ],
        "source_rebates": [[*cells, generator.arrival()] for cells in loads],
        "source_affiliates": affiliates + affiliates[:9],
        "source_partners": partners + partners[:3],
    }
