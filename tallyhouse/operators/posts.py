"""Validate requests to record a call outcome. Validation errors are returned as data, never raised."""

from pyspark.sql import DataFrame

from tallyhouse.functions.json_fields import (
    is_single_object,
    tag_json_values,
    parse_object,
    extract_string,
    extract_integer,
)
from tallyhouse.functions.parsing import ISO_DATE
from tallyhouse.functions.sql import literal, is_in
from tallyhouse.operators.outcomes import STATUSES

MAX_NOTE_LENGTH = 500
ANONYMOUS_USER = "local"


def _validated_text_expr(field: str, condition_template: str) -> str:
    value_expr = extract_string(f"request.content.{field}")
    return f"IF({condition_template.format(value_expr)}, {value_expr}, NULL)"


# Each expression yields the field's value, or null if it fails validation. Only the note is optional.
FIELD_EXPRESSIONS = {
    "customer_id": extract_integer("request.content.customer_id"),
    "seller": _validated_text_expr("seller", "{} != ''"),
    "status": _validated_text_expr("status", is_in("{}", STATUSES)),
    "note": f"IF(request.content.note IS NULL, '', {_validated_text_expr('note', f'length({{}}) <= {MAX_NOTE_LENGTH}')})",
    "queue_date": ISO_DATE.read(extract_string("request.content.queue_date")),
}


def validate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by ``post_id`` and validate them, adding ``accepted`` and listing invalid fields in ``errors``.

    Parsed fields are set only for accepted posts. The timestamp and author come from the receiver, never the body.
    """
    envelope_cols = ["post_id", "body", "recorded_at", "recorded_by"]
    error_exprs = ", ".join(
        f"IF({name} IS NULL, {literal(name)}, NULL)"
        for name in sorted(FIELD_EXPRESSIONS)
    )
    return (
        posts.dropDuplicates(["post_id"])
        .selectExpr(
            "post_id",
            "body",
            "received_at AS recorded_at",
            f"coalesce(user_email, {literal(ANONYMOUS_USER)}) AS recorded_by",
            f"{tag_json_values('body')} AS marked",
        )
        .selectExpr("*", f"{parse_object('marked', FIELD_EXPRESSIONS)} AS request")
        .selectExpr(
            *envelope_cols,
            f"{is_single_object('marked', 'request')} AS well_formed",
            *(f"{expr} AS {name}" for name, expr in FIELD_EXPRESSIONS.items()),
        )
        .selectExpr(
            "*",
            f"IF(well_formed, array_compact(array({error_exprs})), array('body')) AS errors",
        )
        .selectExpr(
            *envelope_cols,
            "size(errors) = 0 AS accepted",
            "errors",
            *(
                f"IF(size(errors) = 0, {name}, NULL) AS {name}"
                for name in FIELD_EXPRESSIONS
            ),
        )
    )
