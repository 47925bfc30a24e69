"""Helpers for the few expressions that are built as Spark SQL strings.

The Column API makes several JVM calls per expression node. That adds up to seconds for
expressions with hundreds of nodes, whereas a SQL string is passed in a single call.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    # Prevent ${...} variable substitution, which Spark applies even inside literals.
    return "'" + escaped.replace("${", "$\\{") + "'"


def quote_identifier(name: str) -> str:
    """Escape and quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def contains_any(text: str, keywords: Iterable[str]) -> str:
    """Build a SQL predicate for whether any keyword is a substring of the expression ``text``."""
    # Searching the UTF-8 bytes gives the same result and is about 25% faster.
    predicates = (
        f"contains(binary({text}), binary({quote_literal(keyword)}))"
        for keyword in keywords
    )
    return " OR ".join(predicates) or "false"


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in SQL let bindings; each is evaluated once and may reference earlier ones.

    Spark's common subexpression elimination does not extend into lambdas, so these values would
    otherwise be recomputed for every array element.
    """
    for name, value in reversed(bindings.items()):
        # Aggregating an empty array passes the initial value directly to the finish lambda.
        body = (
            f"aggregate(array(), {value}, (start, nothing) -> start, {name} -> {body})"
        )
    return body


def hash_terms(terms: str, num_buckets: int) -> str:
    """Build SQL that maps each term to its hash bucket, as a string.

    Feature hashing bounds the vocabulary size without leaving out-of-vocabulary terms.
    """
    return f"transform({terms}, term -> string(pmod(xxhash64(term), {num_buckets})))"
