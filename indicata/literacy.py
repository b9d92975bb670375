"""The literacy-indicator configuration: entities, schemas, checks, rules and labels.

Operators elsewhere in the package are schema-independent; this module is the one place
that names the domain's tables and columns. Column names and order follow the source
system, which publishes results and targets for municipalities (``id_municipio``),
states (``sigla_uf``) and the nation, per year (``ano``), grade (``serie``) and school
network (``rede``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from indicata.operators.quality import FAIL, WARN, Check, RowRule

LEVELS = [f"proporcao_aluno_nivel_{i}" for i in range(9)]
TARGET_YEARS = list(range(2024, 2031))
TARGETS = [f"meta_alfabetizacao_{y}" for y in TARGET_YEARS]
TARGET_PREFIX = "meta_alfabetizacao_"


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_I, _S, _D = T.IntegerType(), T.StringType(), T.DoubleType()

MUNICIPAL_RESULTS = _schema(
    ("ano", _I), ("id_municipio", _S), ("serie", _I), ("rede", _S),
    ("taxa_alfabetizacao", _D), ("media_portugues", _D), *[(c, _D) for c in LEVELS],
)
STATE_RESULTS = _schema(
    ("ano", _I), ("sigla_uf", _S), ("serie", _I), ("rede", _S),
    ("taxa_alfabetizacao", _D), ("media_portugues", _D), *[(c, _D) for c in LEVELS],
)
NATIONAL_TARGETS = _schema(
    ("ano", _I), ("rede", _S), ("taxa_alfabetizacao", _D), *[(c, _D) for c in TARGETS],
    ("percentual_participacao", _D),
)
STATE_TARGETS = _schema(
    ("ano", _I), ("sigla_uf", _S), ("rede", _S), ("taxa_alfabetizacao", _D),
    *[(c, _D) for c in TARGETS], ("percentual_participacao", _D),
)
MUNICIPAL_TARGETS = _schema(
    ("ano", _I), ("id_municipio", _S), ("rede", _S), ("taxa_alfabetizacao", _D),
    *[(c, _D) for c in TARGETS], ("nivel_alfabetizacao", _S), ("percentual_participacao", _D),
)

# School network codes and their labels (0 total, 2 state, 3 municipal, 5 private).
REDE_LABELS = {"0": "total", "2": "estadual", "3": "municipal", "5": "privada"}
MUNICIPAL_NETWORK = "3"
TOTAL_NETWORK = "0"

# State of a municipality: the first two digits of its code, as published by the
# national statistics office.
STATE_BY_PREFIX = {
    "11": "RO", "12": "AC", "13": "AM", "14": "RR", "15": "PA", "16": "AP", "17": "TO",
    "21": "MA", "22": "PI", "23": "CE", "24": "RN", "25": "PB", "26": "PE", "27": "AL",
    "28": "SE", "29": "BA", "31": "MG", "32": "ES", "33": "RJ", "35": "SP", "41": "PR",
    "42": "SC", "43": "RS", "50": "MS", "51": "MT", "52": "GO", "53": "DF",
}

# Valid assessment years and the literacy-rate scale.
YEAR_MIN, YEAR_MAX = 2020, 2030
RATE_MIN, RATE_MAX = 0.0, 100.0

# Risk bands of a literacy rate: below 60 critical, below 75 attention, else normal.
RISK_CUTS = (60.0, 75.0)
RISK_LABELS = ("CRITICO", "ATENCAO", "NORMAL")
RISK_MISSING_BATCH = "SEM_DADO"
RISK_MISSING_STREAM = "NORMAL"

MET, NOT_MET = "ATINGIU", "NAO_ATINGIU"

# Quarantine messages, one per gating rule.
MSG_MUNICIPALITY = "id_municipio ausente ou inválido (esperado 7 dígitos)"
MSG_RATE = "taxa_alfabetizacao fora de [0,100] ou nula"
MSG_YEAR = "ano fora de [2020,2030] ou nulo"
MSG_STATE = "sigla_uf deve ter exatamente duas letras"
MSG_STATE_NULL = "estado não informado"
MSG_MUNICIPALITY_NULL = "município não informado"
MSG_YEAR_SHORT = "ano fora do período avaliado"


@dataclass(frozen=True)
class EntitySpec:
    """One raw entity: where it comes from, its schema, key, checks and rules."""

    name: str
    table: str
    schema: T.StructType
    key: tuple[str, ...]
    checks: tuple[Check, ...]
    rules: tuple[RowRule, ...]
    round_cols: tuple[str, ...] = ()
    round_prefix: str | None = None
    decode: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_YEAR_RULE = RowRule("_dq_ano_valido", "range", "ano", MSG_YEAR, lo=YEAR_MIN, hi=YEAR_MAX)
_YEAR_RULE_SHORT = RowRule("_dq_ano_valido", "range", "ano", MSG_YEAR_SHORT, lo=YEAR_MIN, hi=YEAR_MAX)
_RESULT_ROUND = ("taxa_alfabetizacao", "media_portugues")
_TARGET_ROUND = ("taxa_alfabetizacao",)

INDICADOR_MUNICIPIO = EntitySpec(
    name="indicador_municipio",
    table="municipal_results",
    schema=MUNICIPAL_RESULTS,
    key=("ano", "id_municipio", "serie", "rede"),
    checks=(
        Check("not_null", "id_municipio", FAIL),
        Check("not_null", "ano", FAIL),
        Check("not_null", "taxa_alfabetizacao", FAIL),
        Check("range", "taxa_alfabetizacao", FAIL, lo=RATE_MIN, hi=RATE_MAX),
        Check("in_set", "rede", WARN, values=tuple(REDE_LABELS)),
    ),
    rules=(
        RowRule("_dq_id_municipio_valido", "length", "id_municipio", MSG_MUNICIPALITY, length=7),
        RowRule("_dq_taxa_valida", "range", "taxa_alfabetizacao", MSG_RATE, lo=RATE_MIN, hi=RATE_MAX),
        _YEAR_RULE,
    ),
    round_cols=_RESULT_ROUND,
    decode=REDE_LABELS,
)

INDICADOR_UF = EntitySpec(
    name="indicador_uf",
    table="state_results",
    schema=STATE_RESULTS,
    key=("ano", "sigla_uf", "serie", "rede"),
    checks=(
        Check("not_null", "sigla_uf", FAIL),
        Check("not_null", "ano", FAIL),
        Check("not_null", "taxa_alfabetizacao", WARN),
        Check("range", "taxa_alfabetizacao", WARN, lo=RATE_MIN, hi=RATE_MAX),
    ),
    rules=(
        RowRule("_dq_uf_valida", "length", "sigla_uf", MSG_STATE, length=2),
        RowRule("_dq_taxa_valida", "range", "taxa_alfabetizacao", None, gating=False, lo=RATE_MIN, hi=RATE_MAX),
        _YEAR_RULE,
    ),
    round_cols=_RESULT_ROUND,
    decode=REDE_LABELS,
)

META_BRASIL = EntitySpec(
    name="meta_brasil",
    table="national_targets",
    schema=NATIONAL_TARGETS,
    key=("ano", "rede"),
    checks=(
        Check("not_null", "ano", FAIL),
        Check("not_null", "meta_alfabetizacao_2030", WARN),
    ),
    rules=(RowRule("_dq_chave_valida", "not_null", "ano"), _YEAR_RULE),
    round_cols=_TARGET_ROUND,
    round_prefix=TARGET_PREFIX,
)

META_UF = EntitySpec(
    name="meta_uf",
    table="state_targets",
    schema=STATE_TARGETS,
    key=("ano", "sigla_uf", "rede"),
    checks=(Check("not_null", "sigla_uf", FAIL), Check("not_null", "ano", FAIL)),
    rules=(RowRule("_dq_chave_valida", "not_null", "sigla_uf", MSG_STATE_NULL), _YEAR_RULE_SHORT),
    round_cols=_TARGET_ROUND,
    round_prefix=TARGET_PREFIX,
)

META_MUNICIPIO = EntitySpec(
    name="meta_municipio",
    table="municipal_targets",
    schema=MUNICIPAL_TARGETS,
    key=("ano", "id_municipio", "rede"),
    checks=(Check("not_null", "id_municipio", FAIL), Check("not_null", "ano", FAIL)),
    rules=(RowRule("_dq_chave_valida", "not_null", "id_municipio", MSG_MUNICIPALITY_NULL), _YEAR_RULE_SHORT),
    round_cols=_TARGET_ROUND,
    round_prefix=TARGET_PREFIX,
)

ENTITIES: tuple[EntitySpec, ...] = (INDICADOR_MUNICIPIO, INDICADOR_UF, META_BRASIL, META_UF, META_MUNICIPIO)
ENTITY_BY_NAME = {e.name: e for e in ENTITIES}

# Gold view names, in publication order.
VIEW_UNIT_ATTAINMENT = "alfabetizacao_por_municipio"
VIEW_STATE_TREND = "evolucao_temporal"
VIEW_UNIT_RANKING = "ranking_municipios"
VIEW_TARGET_COMPARISON = "comparacao_metas_nacionais"
GOLD_VIEWS = (VIEW_UNIT_ATTAINMENT, VIEW_STATE_TREND, VIEW_UNIT_RANKING, VIEW_TARGET_COMPARISON)

STREAM_TABLE = "alfabetizacao"

# Run-stamp columns that fingerprints ignore: they change on every run by design.
VOLATILE_COLUMNS = (
    "_ingestion_timestamp",
    "_ingestion_date",
    "_job_name",
    "_silver_processed_at",
    "_quarentena_ts",
    "_gold_processed_at",
)
