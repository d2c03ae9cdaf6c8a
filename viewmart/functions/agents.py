"""Classify user agent strings by browser and operating system using ordered rules."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, regexp_extract, when

from viewmart.functions import ColumnOrName, as_column

UNKNOWN_FAMILY = "Other"

# Rules become part of the query plan, so a rule table must be small.
MAX_RULES = 5_000


class Rule(NamedTuple):
    """A case-sensitive regex, matched anywhere in the user agent, and the label it assigns.

    If `family` is None, the label is the pattern's first capture group.
    """

    pattern: str
    family: str | None = None


@dataclass(frozen=True)
class AgentRules:
    """Browser and operating system rules. Within each list the first match wins."""

    browser: tuple[Rule, ...]
    os: tuple[Rule, ...]

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> "AgentRules":
        """Load rules from (rule_no, kind, pattern, family) rows. Lower `rule_no` has priority."""
        rows = rules_df.orderBy("rule_no").limit(MAX_RULES + 1).collect()
        if len(rows) > MAX_RULES:
            raise ValueError(
                f"A table of agent rules may have at most {MAX_RULES} rows."
            )

        def build_rules(kind: str) -> tuple[Rule, ...]:
            return tuple(
                Rule(row.pattern, row.family) for row in rows if row.kind == kind
            )

        return cls(browser=build_rules("browser"), os=build_rules("os"))


def browser_family(user_agent: ColumnOrName, rules: AgentRules) -> Column:
    """Return the browser family: 'Other' if no rule matches, null for null input."""
    return _first_match(as_column(user_agent), rules.browser)


def os_family(user_agent: ColumnOrName, rules: AgentRules) -> Column:
    """Return the operating system family: 'Other' if no rule matches, null for null input."""
    return _first_match(as_column(user_agent), rules.os)


def _first_match(user_agent: Column, rules: tuple[Rule, ...]) -> Column:
    label = when(user_agent.isNull(), lit(None))
    for rule in rules:
        # (?d) makes "." stop at a line feed only, as in most other regular expression engines.
        pattern = f"(?d){rule.pattern}"
        family = (
            regexp_extract(user_agent, pattern, 1)
            if rule.family is None
            else rule.family
        )
        label = label.when(user_agent.rlike(pattern), family)
    return label.otherwise(UNKNOWN_FAMILY)
