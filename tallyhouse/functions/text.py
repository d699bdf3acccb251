"""Normalization of identifiers and names."""

TAX_ID_DIGITS = 14


def tax_id(text: str) -> str:
    """Strip non-digits from a tax id and left-pad it with zeros. Return null if it has no digits.

    Overlong ids are not truncated, since that would hide the error and could merge two businesses.
    """
    digits = f"regexp_replace({text}, '[^0-9]+', '')"
    return (
        f"CASE WHEN length({digits}) >= {TAX_ID_DIGITS} THEN {digits} "
        f"WHEN {digits} != '' THEN lpad({digits}, {TAX_ID_DIGITS}, '0') END"
    )


def normalize_name(text: str) -> str:
    """Trim a name, collapse repeated spaces and capitalize each word."""
    return f"initcap(regexp_replace(trim({text}), '  +', ' '))"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only spaces. The result is never null."""
    return f"({text} IS NULL OR trim({text}) = '')"
