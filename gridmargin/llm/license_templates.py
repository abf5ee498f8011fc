"""Default templates for license detection: short notices and standard license texts."""

import tomllib
from dataclasses import dataclass
from functools import cache
from importlib import resources

# License categories, ordered from least to most restrictive.
TERMS = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")


@dataclass(frozen=True)
class LicenseTemplate:
    """A reference text that identifies `license`, with `terms` as its category from `TERMS`.

    Short notices differ mainly in the license name, so a passage must contain the full name given
    in `naming` to match, regardless of its similarity score.
    """

    license: str
    terms: str
    text: str
    naming: str = ""

    def __post_init__(self):
        if self.terms not in TERMS:
            raise ValueError(f"terms must be one of {TERMS}, not {self.terms!r}")


@cache
def default_templates() -> tuple[LicenseTemplate, ...]:
    """Load the bundled license texts and generate a notice for each license name and phrasing."""
    catalog = tomllib.loads(
        (resources.files(__package__) / "licenses.toml").read_text("utf-8")
    )
    templates = []
    for license_id, entry in catalog["licenses"].items():
        for text in entry.get("texts", []):
            templates.append(LicenseTemplate(license_id, entry["terms"], text))
        for name in entry.get("names", []):
            for phrasing in catalog["phrasings"]:
                templates.append(
                    LicenseTemplate(
                        license_id, entry["terms"], phrasing.format(name), name
                    )
                )
        if "gnu" in entry:
            header = catalog["gnu_header"].format(**entry["gnu"])
            templates.append(LicenseTemplate(license_id, entry["terms"], header))
    return tuple(templates)
