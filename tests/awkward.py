"""Synthetic edge-case tables with nulls, duplicates, ties and boundary values.

Values are sampled from small pools so that keys collide often. The random seed is fixed.
"""

import random
from datetime import date, datetime, timedelta

from carebeacon import schemas
from carebeacon.plans.demo import POLICY
from carebeacon.vocabulary import (
    CLASSIFIER_LABEL,
    LINKED_SYSTEMS,
    METHODS,
    PROVENANCE_SOURCES,
    SEMANTIC_LABEL,
    VIOLENCE,
)
from tests.rows import ENDPOINT, parse_utc, body, request

PERSON_IDS = [-5, 0, *range(1, 40), 2**62]
CPF_NUMBERS = [f"{number:011d}" for number in range(101, 161)]
CNS_NUMBERS = [f"7{number:014d}" for number in range(1, 30)]
INVALID_IDENTIFIERS = [
    None,
    "",
    " ",
    "\t",
    "abc",
    "0" * 11,
    "0" * 15,
    "１２３",
    "12\n",
    " 000.000.001-01 ",
]
SOURCE_IDS = ["1", "01", "10", "9", "a", "ab", "é", "\U0001f600", "￮", "9" * 19]
TIMESTAMPS = [
    parse_utc("2026-08-31 23:00") + timedelta(minutes=30 * step) for step in range(8)
] + [
    parse_utc("2026-08-01 23:59:59.999999"),
    parse_utc("2026-09-03 00:00:00.000001"),
    parse_utc("2026-09-30 23:00"),
    parse_utc("2026-10-04 12:00"),
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    f"[{body('1')}]",
    f"{body('1')} x",
    f"{body('1')}{body('2')}",
    f'{body("1")},"end"]',
    f"\n {body('1')}\r\n",
    body("1").replace('"', "'"),
    body("1").replace('"1"', "1"),
    body("1").replace('"1"', "null"),
    body("1").replace("}]", "},]"),
    body("1").replace("}]", "}, null]"),
    body("1").replace("tipo", "Tipo"),
    body("1").replace('{"tipo"', '{"valor": 5, "tipo"'),
    body("1").replace("]}", '], "identificadores": 5}'),
    body("1").replace("]}", '], "x": NaN}'),
    body(),
    body(*CPF_NUMBERS[:11]),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RandomRowGenerator(seed)
    record_ids = range(1, 400)
    return {
        schemas.PEOPLE: [
            generator.person(person_id)
            for person_id in PERSON_IDS[:-4] + PERSON_IDS[-1:]
        ],
        schemas.RECORDS: [generator.record(number) for number in record_ids],
        schemas.SOURCE_ROWS: generator.with_copies(
            [generator.source_row() for _ in range(600)]
        ),
        schemas.LABELS: generator.with_copies([generator.label() for _ in range(300)]),
        schemas.DELIVERED_RESULTS: generator.with_copies(
            [generator.result() for _ in range(400)]
        ),
        schemas.INDIVIDUALS: [
            {"id": person_id, "created_at": generator.choice(TIMESTAMPS)}
            for person_id in PERSON_IDS[::2] + [2, 4]
        ],
        schemas.IDENTIFIERS: [generator.identifier(number) for number in range(70)],
        schemas.EVENTS: [generator.event(number) for number in range(-3, 250)],
        schemas.COUNTERS: generator.counters(),
        schemas.LOOKUPS: [generator.lookup(number) for number in range(-3, 400)],
        schemas.REQUESTS: generator.with_copies(
            [generator.request(number) for number in range(500)]
        ),
        schemas.ROSTER: generator.with_copies(
            [generator.roster_row() for _ in range(60)]
        ),
    }


class _RandomRowGenerator(random.Random):
    def mostly(self, common_values: list, edge_cases: list, common_rate: float = 0.8):
        return self.choice(common_values if self.random() < common_rate else edge_cases)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5)

    def person(self, person_id: int) -> dict:
        return {
            "id_pessoa": person_id,
            "sexo": self.mostly(["F"], ["M", "f", "F ", None]),
            "nome": self.choice(["Ana Teste", "ANA TESTE", "Zoé d'Exemplo", "", None]),
            "nome_mae": self.choice(["Eva Teste", "IGNORADA", None]),
            "dt_nascimento": self.choice([date(1990, 2, 1), date(1, 1, 1), None]),
            "raca_cor": self.choice(
                ["Parda", " PARDA ", "INDÍGENA", "ALL", "", " ", None]
            ),
        }

    def record(self, number: int) -> dict:
        typical_date = datetime(2025, 1, 1) + timedelta(
            days=30 * self.randrange(22) + self.randrange(2)
        )
        edge_case_dates = [
            None,
            datetime(2024, 12, 31, 23, 59, 59),
            datetime(2026, 7, 1),
        ]
        return {
            "id_registro_linkage": number,
            "id_pessoa": self.mostly(PERSON_IDS, [None, 1]),
            "dt_registro": self.mostly([typical_date], edge_case_dates),
            "idade_pessoa_registro": self.mostly(
                [18, 29, 30, 45, 60, 120], [None, -1, 17, 121]
            ),
            "codigo_cnes": self.mostly(
                [None, *range(-1, 25)], [22187, 28665, 9384324], 0.85
            ),
        }

    def source_row(self) -> dict:
        return {
            "id_registro_linkage": self.mostly([self.randrange(420)], [None, 5], 0.9),
            "fonte": self.choice([*LINKED_SYSTEMS, LINKED_SYSTEMS[0], "ESUS_APS"]),
            "cd_tba_co_seq_atend": self.choice([None, -1, 9, 10]),
            "nu_not": self.choice(
                [" 007 ", "7", "-7", "7\n", "9" * 18, None, *SOURCE_IDS]
            ),
            "nu_doc": self.mostly(CPF_NUMBERS, INVALID_IDENTIFIERS, 0.5),
            "nu_cns": self.mostly(CNS_NUMBERS, [*INVALID_IDENTIFIERS, None, None], 0.4),
        }

    def label(self) -> dict:
        return {
            "id_registro_linkage": self.mostly([self.randrange(420)], [None, 5], 0.9),
            "id_rotulo": self.randrange(4),
            "tipo_metodo": self.mostly(
                [SEMANTIC_LABEL, CLASSIFIER_LABEL], [None, "classificação"]
            ),
            "tipo_violencia": self.choice(["física", "Física", "moral", "", None]),
        }

    def result(self) -> dict:
        file_seq = self.choice([-3, 0, 1, 2, 7, 10, 13, 100])
        valid_dates = [
            "2026-01-02",
            "20260103",
            "\xa02026-01-02T23:00-03:00",
            "0001-01-01",
            "1582-10-10",
        ]
        invalid_dates = [
            None,
            "",
            "2026",
            "2026-3-4",
            "0000-01-01",
            "2026-02-30",
            "20260103 1",
        ]
        valid_rate = 0.7 if file_seq in (7, 13) else 1
        # Identifiers are unique per person in the earliest files, so strict loads can make progress.
        person_id = self.choice(PERSON_IDS)
        return {
            "file_seq": file_seq,
            "id_pessoa": self.mostly([person_id], [None], 0.95),
            "tipo_evento": self.mostly([VIOLENCE], [None, "None", "outro"]),
            "metodo_identificacao": self.mostly(
                list(METHODS), [None, "N_A"], valid_rate
            ),
            "data_identificacao": self.mostly(valid_dates, invalid_dates, valid_rate),
            "tipo_identificador": self.mostly(["cpf"], ["cns", "CPF", None]),
            "valor_identificador": (
                f"9{PERSON_IDS.index(person_id)}"
                if file_seq < 1 or self.random() < 0.85
                else self.mostly(CPF_NUMBERS, INVALID_IDENTIFIERS, 0.5)
            ),
            "banco_origem_identificacao": self.mostly(
                list(PROVENANCE_SOURCES),
                [None, "NaN", "\te-SUS \xa0APS\n", "e-sus aps"],
                0.6,
            ),
            "id_registro_identificacao": self.mostly(
                ["1", "01", " 1\n"], [None, " NULL", "", "a"]
            ),
            "gera_alerta": self.mostly([True, False], [None], valid_rate),
        }

    def identifier(self, number: int) -> dict:
        return {
            "id": number,
            "individuo_id": self.choice(PERSON_IDS),
            "tipo_identificador": self.mostly(["cpf"], ["cns", "prontuario"]),
            "valor_identificador": self.mostly(CPF_NUMBERS, ["", "abc", "0" * 11]),
            "created_at": self.mostly([parse_utc("2025-01-01")], TIMESTAMPS, 0.6),
        }

    def event(self, number: int) -> dict:
        boundary_timestamps = [
            parse_utc("2025-10-31 23:59:59"),
            parse_utc("2025-11-01"),
            parse_utc("2026-02-28 23:00"),
        ]
        return {
            "id": number,
            "individuo_id": self.mostly(PERSON_IDS, [1, 2, 3], 0.6),
            "tipo_evento": self.mostly([VIOLENCE], ["outro"]),
            "data_identificacao": self.choice(
                [date(2026, 1, 2), date(2026, 9, 1), date(1, 1, 1)]
            ),
            "metodo_identificacao": self.choice([*METHODS, "Outro", ""]),
            "banco_origem_identificacao": self.choice(
                [None, None, "", *PROVENANCE_SOURCES]
            ),
            "id_registro_identificacao": self.mostly([None], ["", *SOURCE_IDS], 0.5),
            "gera_alerta": self.random() < 0.7,
            "created_at": self.mostly(TIMESTAMPS, boundary_timestamps, 0.9),
        }

    def counters(self) -> list[dict]:
        return [
            {
                "endpoint": endpoint,
                "tipo_evento": VIOLENCE,
                "metodo_identificacao": method,
                "dia": day,
                "total_chamadas": self.choice([0, 32, 20_000]) if day.month != 5 else 0,
                "respostas_positivas": self.choice([0, 1, 201]),
                "updated_at": self.choice(TIMESTAMPS),
            }
            for endpoint in (ENDPOINT, "")
            for method in (None, "", *METHODS)
            for day in (
                date(2026, 3, 8),
                date(2026, 3, 9),
                date(2026, 5, 1),
                date(2026, 9, 1),
            )
            if self.random() < 0.8
        ]

    def lookup(self, number: int) -> dict:
        def generate_identifier() -> dict | None:
            identifier_type = self.mostly(
                ["cpf"], ["cns", "prontuario", "CPF", "", None]
            )
            value = self.mostly(CPF_NUMBERS, [*INVALID_IDENTIFIERS, "　abc\x85"])
            return self.mostly(
                [{"tipo": identifier_type, "valor": value}], [None], 0.98
            )

        identifiers = [
            generate_identifier() for _ in range(self.mostly([1, 1, 2], [0, 3, 10, 11]))
        ]
        return {
            "request_id": number,
            "request_ts": self.choice(TIMESTAMPS),
            "endpoint": self.mostly([ENDPOINT], [""]),
            "tipo_evento": self.mostly([VIOLENCE], ["Violencia"], 0.95),
            "identificadores": self.mostly(
                [identifiers], [None, identifiers[:1] * 2], 0.9
            ),
        }

    def request(self, number: int) -> dict:
        edge_case_paths = [
            "/health",
            "/health/db",
            "/healthz",
            f"{ENDPOINT}/",
            f"{ENDPOINT}\n",
            "/",
        ]
        row = request(
            number,
            when=self.choice(TIMESTAMPS)
            + timedelta(seconds=self.choice([0, 0.999, 299.9, 300])),
            skew=self.mostly([0], [-301, -300, 300, 301]),
            http_method=self.mostly(["POST"], ["post", "GET", "OPTIONS"], 0.9),
            url_path=self.mostly([ENDPOINT], edge_case_paths, 0.9),
            url_query=self.choice([None, "", "a=é"]),
            request_body=self.mostly(
                [
                    body(self.choice(CPF_NUMBERS)),
                    body(*self.sample(CNS_NUMBERS, 3)),
                    body(*CPF_NUMBERS[:5]),
                ],
                MALFORMED_BODIES,
            ),
            origin=self.mostly(
                [None, "", *POLICY.origins], ["https://outro.example"], 0.95
            ),
            api_key=self.mostly(
                list(POLICY.api_keys[:2]), [None, "", "demo-key-9"], 0.9
            ),
            duration_ms=self.mostly(
                [self.random()], [None, float("nan"), float("-inf")]
            ),
        )
        timestamp = row["x_timestamp"]
        edge_case_headers = [
            None,
            "",
            f" +0{timestamp} ",
            f"{timestamp}999",
            f"{timestamp}.0",
            f"{timestamp}\n",
            str(-(2**63)),
        ]
        return row | {
            "x_timestamp": self.mostly([timestamp], edge_case_headers),
            "x_signature": self.mostly([row["x_signature"]], [None, "", "F" * 64], 0.9),
        }

    def roster_row(self) -> dict:
        names = [
            "Ana Teste",
            ' ana  "teste", ',
            "Zoé\nd'Exemplo",
            "a\r\nb",
            "\\",
            "#",
            "",
            None,
        ]
        edge_case_ids = ["", None, " ", " 04 ", "4.0", "#N/D", "-5", "4\n", "9" * 18]
        return {
            "row_id": self.choice(["1", "2", "10", "x", "", None]),
            "nome": self.choice(names),
            "mae": self.choice(["Eva Teste", "", None]),
            "nascimento": self.choice(
                ["1990-02-01", "01/02/1990", "31/02/1990", "", None]
            ),
            "id_pessoa": self.mostly(
                [str(person_id) for person_id in PERSON_IDS[1:25]], edge_case_ids, 0.6
            ),
            "nome_encontrado": self.choice(names),
        }
