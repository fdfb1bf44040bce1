"""Station name normalisation.

Rules are literal strings, so they are matched with `startswith` and `endswith`. This is much
cheaper than a regular expression and avoids special handling of a trailing newline.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickstand.functions.conditions import any_of, case_when
from kickstand.rules import NAME_RULES, STANDARD, CleaningOptions, NameRule


def matches_rule(name: Column, rule: NameRule) -> Column:
    """Check whether the name has the rule's prefix or suffix."""
    return (
        name.endswith(rule.affix)
        if rule.anchor == "suffix"
        else name.startswith(rule.affix)
    )


def any_match(columns: Sequence[str], rules: Sequence[NameRule] = NAME_RULES) -> Column:
    """Check whether any column matches any rule."""
    return any_of(
        matches_rule(name, rule) for name in map(F.col, columns) for rule in rules
    )


def extract_affix(name: Column, anchor: str, length: Column | int) -> Column:
    """Extract a prefix or suffix of `length` characters, depending on `anchor`."""
    return F.substring(name, -length if anchor == "suffix" else 1, length)


def remove_affix(name: Column, anchor: str, length: Column | int) -> Column:
    """Remove a prefix or suffix of `length` characters, depending on `anchor`."""
    if anchor == "suffix":
        return F.substring(name, 1, F.length(name) - length)
    return F.substr(name, F.lit(length + 1))


def strip_first_match(
    name: Column, rules: Sequence[NameRule] = NAME_RULES, longest_first: bool = False
) -> Column:
    """Remove the affix of the first matching rule once, without trimming whitespace.

    With `longest_first`, suffixes are tried before prefixes and longer ones before shorter.
    """
    if longest_first:
        rules = sorted(
            rules, key=lambda rule: (rule.anchor == "prefix", -len(rule.affix))
        )
    cases = (
        (
            any_of(matches_rule(name, rule) for rule in group),
            remove_affix(name, anchor, length),
        )
        for anchor, length, group in _group_rules_by_affix(rules)
    )
    return case_when(cases, otherwise=name)


def _group_rules_by_affix(
    rules: Sequence[NameRule],
) -> Iterator[tuple[str, int, list[NameRule]]]:
    """Group rules into CASE branches by anchor and affix length, preserving precedence.

    A rule is unreachable if an earlier rule matches its affix. Among the remaining rules, the
    first match for an anchor is also the longest, so they can be sorted by length. Fewer
    branches keep the generated method small enough for the JVM to compile.
    """
    reachable = [
        rule
        for i, rule in enumerate(rules)
        if not any(earlier.hides(rule) for earlier in rules[:i])
    ]
    for anchor, anchor_rules in groupby(reachable, key=lambda rule: rule.anchor):
        longest_first = sorted(anchor_rules, key=lambda rule: -len(rule.affix))
        for length, group in groupby(longest_first, key=lambda rule: len(rule.affix)):
            yield anchor, length, list(group)


def strip_prefix(name: Column, prefix: str) -> Column:
    """Remove one leading `prefix`, if present."""
    return strip_first_match(name, [NameRule("prefix", prefix)])


@cache
def first_pass(column: str, options: CleaningOptions = STANDARD) -> Column:
    """Apply the name rules to the column. Cached because the large expression is slow to build."""
    return strip_first_match(F.col(column), options.name_rules, options.longest_match)


def cleaned_name(column: str, options: CleaningOptions = STANDARD) -> Column:
    """Apply the name rules and strip the rack prefix in a single expression.

    Intended for lists of names. Nulls are preserved.
    """
    # `strip_prefix` references its input three times, which would triple the generated code.
    return F.regexp_replace(
        first_pass(column, options), rf"\A{re.escape(options.rack_prefix)}", ""
    )


def strip_until_stable(name: Column, options: CleaningOptions) -> Column:
    """Repeat both cleaning passes until convergence; return a struct of `stable_name` and `rounds`.

    Every iteration that changes the name shortens it, so its length bounds the iteration count.
    """

    def make_state(stable_name: Column, rounds: Column, converged: Column) -> Column:
        return F.struct(
            stable_name.alias("stable_name"),
            rounds.alias("rounds"),
            converged.alias("settled"),
        )

    def apply_passes(state: Column, _: Column) -> Column:
        current = state["stable_name"]
        stripped = strip_first_match(current, options.name_rules, options.longest_match)
        stripped = strip_prefix(stripped, options.rack_prefix)
        changed = stripped != current
        next_state = make_state(
            stripped, state["rounds"] + changed.cast("int"), ~changed
        )
        return F.when(state["settled"], state).otherwise(next_state)

    iterations = F.sequence(F.lit(0), F.length(name))
    final_state = F.aggregate(
        iterations, make_state(name, F.lit(0), F.lit(False)), apply_passes
    )
    return final_state.dropFields("settled")
