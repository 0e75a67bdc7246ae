"""Names and declared schemas of the tables that the jobs read and maintain."""

PEOPLE = "pessoa"
RECORDS = "registro_linkage"
SOURCE_ROWS = "registro_tratado"
LABELS = "registro_rotulo"
LINKAGE_TABLES = (PEOPLE, RECORDS, SOURCE_ROWS, LABELS)

INDIVIDUALS = "individuo"
IDENTIFIERS = "individuo_identificador"
EVENTS = "individuo_evento"
REGISTRY_TABLES = (INDIVIDUALS, IDENTIFIERS, EVENTS)

LOAD_LOG = "load_log"
LOAD_CONFLICTS = "load_conflicts"
LOAD_QUARANTINE = "load_quarantine"

EXTRACT = "extract"
DELIVERED_RESULTS = "resultado"
COUNTERS = "metricas_diarias_endpoint"
LOOKUPS = "consulta"
REQUESTS = "requisicao"
ROSTER = "pessoas_planilha"

# Required columns of a result file.
RESULT_COLUMNS = (
    "id_pessoa",
    "tipo_evento",
    "metodo_identificacao",
    "data_identificacao",
    "tipo_identificador",
    "valor_identificador",
    "banco_origem_identificacao",
    "id_registro_identificacao",
    "gera_alerta",
)

# Columns of a roster spreadsheet, in file order.
ROSTER_COLUMNS = (
    "row_id",
    "nome",
    "mae",
    "nascimento",
    "id_pessoa",
    "nome_encontrado",
    "nome_mae_encontrado",
    "dt_nascimento_encontrada",
    "sexo",
    "raca_cor",
    "orientacao_sexual",
    "identidade_genero",
    "id_bairro_ultimo",
    "sim_nome",
    "sim_nome_mae",
    "sim_data",
    "score_final",
    "match_percentual",
    "is_match_exato",
)

IDENTIFIER_KEY = ("tipo_identificador", "valor_identificador")
PROVENANCE_COLUMNS = ("banco_origem_identificacao", "id_registro_identificacao")
EVENT_KEY = ("individuo_id", "tipo_evento", "metodo_identificacao", *PROVENANCE_COLUMNS)
EVIDENCE_COLUMNS = ("metodo_identificacao", "data_identificacao", *PROVENANCE_COLUMNS)
EVENT_CONTENT_COLUMNS = (
    "individuo_id",
    "tipo_evento",
    *EVIDENCE_COLUMNS,
    "gera_alerta",
)
COUNTER_KEY = ("endpoint", "tipo_evento", "metodo_identificacao", "dia")

# Maps column names to their serving database names, where they differ.
DATABASE_COLUMN_NAMES = {"dia": "data"}

# Result file schema with the date and record id as strings.
TEXT_RESULT_SCHEMA = (
    "id_pessoa BIGINT, tipo_evento STRING, metodo_identificacao STRING, "
    "data_identificacao STRING, tipo_identificador STRING, valor_identificador STRING, "
    "banco_origem_identificacao STRING, id_registro_identificacao STRING, gera_alerta BOOLEAN"
)

TABLE_SCHEMAS = {
    PEOPLE: (
        "id_pessoa BIGINT, sexo STRING, nome STRING, nome_mae STRING, dt_nascimento DATE, "
        "raca_cor STRING"
    ),
    RECORDS: (
        "id_registro_linkage BIGINT, id_pessoa BIGINT, dt_registro TIMESTAMP_NTZ, "
        "idade_pessoa_registro INT, codigo_cnes INT"
    ),
    SOURCE_ROWS: (
        "id_registro_linkage BIGINT, fonte STRING, cd_tba_co_seq_atend BIGINT, nu_not STRING, "
        "nu_doc STRING, nu_cns STRING"
    ),
    LABELS: (
        "id_registro_linkage BIGINT, id_rotulo BIGINT, tipo_metodo STRING, tipo_violencia STRING"
    ),
    EXTRACT: (
        "id_pessoa BIGINT, tipo_evento STRING, metodo_identificacao STRING, "
        "data_identificacao DATE, tipo_identificador STRING, valor_identificador STRING, "
        "banco_origem_identificacao STRING, id_registro_identificacao BIGINT, gera_alerta BOOLEAN"
    ),
    DELIVERED_RESULTS: f"file_seq INT, {TEXT_RESULT_SCHEMA}",
    INDIVIDUALS: "id BIGINT, created_at TIMESTAMP",
    IDENTIFIERS: (
        "id BIGINT, individuo_id BIGINT, tipo_identificador STRING, valor_identificador STRING, "
        "created_at TIMESTAMP"
    ),
    EVENTS: (
        "id BIGINT, individuo_id BIGINT, tipo_evento STRING, data_identificacao DATE, "
        "metodo_identificacao STRING, banco_origem_identificacao STRING, "
        "id_registro_identificacao STRING, gera_alerta BOOLEAN, created_at TIMESTAMP"
    ),
    LOAD_LOG: (
        "file_seq INT, file STRING, status STRING, reason STRING, rows_copiadas BIGINT, "
        "rows_staged BIGINT, bad_rows BIGINT, conflict_rows BIGINT, individuos_inseridos BIGINT, "
        "identificadores_inseridos BIGINT, eventos_inseridos BIGINT, digest STRING, "
        "base_version INT, logged_at TIMESTAMP"
    ),
    LOAD_CONFLICTS: (
        "file_seq INT, tipo_identificador STRING, valor_identificador STRING, "
        "id_pessoa_novo BIGINT, id_pessoa_existente BIGINT, n_rows BIGINT, logged_at TIMESTAMP"
    ),
    LOAD_QUARANTINE: (
        "file_seq INT, "
        + ", ".join(f"{name} STRING" for name in RESULT_COLUMNS)
        + ", reason STRING, logged_at TIMESTAMP"
    ),
    COUNTERS: (
        "endpoint STRING, tipo_evento STRING, metodo_identificacao STRING, dia DATE, "
        "total_chamadas BIGINT, respostas_positivas BIGINT, updated_at TIMESTAMP"
    ),
    LOOKUPS: (
        "request_id BIGINT, request_ts TIMESTAMP, endpoint STRING, tipo_evento STRING, "
        "identificadores ARRAY<STRUCT<tipo: STRING, valor: STRING>>"
    ),
    REQUESTS: (
        "request_id BIGINT, received_at TIMESTAMP, http_method STRING, url_path STRING, "
        "url_query STRING, request_body STRING, origin STRING, api_key STRING, "
        "x_timestamp STRING, x_signature STRING, duration_ms DOUBLE"
    ),
    ROSTER: ", ".join(f"{name} STRING" for name in ROSTER_COLUMNS),
}
