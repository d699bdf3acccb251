"""Licence templates that documents are matched against."""

import tomllib
from dataclasses import dataclass
from importlib import resources


@dataclass(frozen=True)
class Template:
    """One text variant of a licence. An ``exact`` template, such as a versioned name, must match word for word."""

    license: str
    text: str
    exact: bool = False


def get_standard_templates() -> list[Template]:
    """Load the bundled names, notices and short texts of widely used licences."""
    catalogue = tomllib.loads(
        resources.files(__package__).joinpath("templates.toml").read_text("utf-8")
    )
    return [
        Template(license_id, text, exact=kind == "names")
        for license_id, variants in catalogue.items()
        for kind, texts in variants.items()
        for text in texts
    ]
