"""Rule-based classification of firm size, quarterly institution risk and irregularity theme."""

from collections.abc import Iterable, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lower, when


class RiskRule(NamedTuple):
    label: str
    volume_above: int
    grade_below: Decimal


# Risk rules in descending order of severity.
RISK_RULES = (
    RiskRule("CRÍTICO", 1000, Decimal("2")),
    RiskRule("ALTO", 500, Decimal("3")),
    RiskRule("MÉDIO", 100, Decimal("3.5")),
)
LOWEST_RISK = "BAIXO"
RISK_CLASSES = (*(rule.label for rule in RISK_RULES), LOWEST_RISK)

# Category prefixes that identify the largest firms. The bank complaint data has used two different labels.
TOP_PREFIXES = ("Top",)
BANK_TOP_PREFIXES = ("Top", "Mais de quatro")

# Keyword-to-theme mapping, in order of precedence.
THEME_KEYWORDS = {
    "cartão": "Cartões",
    "empréstimo": "Empréstimos",
    "tarifa": "Tarifas",
    "pagamento": "Pagamentos",
    "investimento": "Investimentos",
    "atendimento": "Atendimento",
    "conta": "Contas",
}
OTHER_THEME = "Outros"


def first_matching_label(cases: Iterable[tuple[Column, str]], default: str) -> Column:
    """Return the label of the first true condition, or `default` if none matches."""
    (condition, label), *remaining_cases = cases
    case_expr = when(condition, label)
    for condition, label in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def size_class(category: Column, top_prefixes: Sequence[str] = TOP_PREFIXES) -> Column:
    """Return 'Top' for the largest firms and 'Demais' for all others, including unknown categories."""
    return first_matching_label(
        ((category.startswith(prefix), "Top") for prefix in top_prefixes), "Demais"
    )


def risk_class(
    volume: Column, grade: Column, rules: Sequence[RiskRule] = RISK_RULES
) -> Column:
    """Classify risk, which rises with more complaints and a lower ombudsman grade. Null if either input is null."""
    cases = (
        ((volume > rule.volume_above) & (grade < rule.grade_below), rule.label)
        for rule in rules
    )
    return when(
        volume.isNotNull() & grade.isNotNull(), first_matching_label(cases, LOWEST_RISK)
    )


def keyword_theme(wording: Column) -> Column:
    lowercased = lower(wording)
    cases = (
        (lowercased.contains(keyword), theme)
        for keyword, theme in THEME_KEYWORDS.items()
    )
    return first_matching_label(cases, OTHER_THEME)
