"""Vocabularies and parameters of the two reporting profiles.

Every literal that decides a result lives here, so a deployment with other
channel names or another login host changes one object instead of the
operators. ``CleanConfig`` drives the clean (dashboard) profile and
``RawConfig`` the raw (command-line) profile.
"""

from __future__ import annotations

from dataclasses import dataclass

# Canonical column names of an export, in the order the reports list them.
CANONICAL = (
    "Contact Name",
    "Contact Email",
    "EventSource",
    "EventAction",
    "EventDate",
    "Report Title",
    "Authors",
    "Leaf product",
    "Account Name",
)

# Every canonical name but the optional "Account Name" is required.
REQUIRED = CANONICAL[:8]

# Header aliases (compared after trimming and lower-casing) and the canonical
# name each one binds to.
ALIASES = {
    "contact name": "Contact Name",
    "name": "Contact Name",
    "contact email": "Contact Email",
    "email": "Contact Email",
    "eventsource": "EventSource",
    "source": "EventSource",
    "event source": "EventSource",
    "eventaction": "EventAction",
    "action": "EventAction",
    "event action": "EventAction",
    "eventdate": "EventDate",
    "date": "EventDate",
    "event date": "EventDate",
    "report title": "Report Title",
    "title": "Report Title",
    "report": "Report Title",
    "authors": "Authors",
    "author": "Authors",
    "leaf product": "Leaf product",
    "product": "Leaf product",
    "category": "Leaf product",
    "account name": "Account Name",
    "account": "Account Name",
    "client name": "Account Name",
    "client": "Account Name",
}

# Canonical header name -> column name in the event tables.
COLUMN_OF = {
    "Contact Name": "contact_name",
    "Contact Email": "contact_email",
    "EventSource": "event_source",
    "EventAction": "event_action",
    "EventDate": "event_date",
    "Report Title": "report_title",
    "Authors": "authors",
    "Leaf product": "leaf_product",
    "Account Name": "account_name",
}

# The nine text columns of an export row, in canonical order.
TEXT_COLUMNS = tuple(COLUMN_OF[c] for c in CANONICAL)

# Columns that the clean profile trims and scrubs (all text but date and account).
SCRUBBED_COLUMNS = (
    "contact_name",
    "contact_email",
    "event_source",
    "event_action",
    "report_title",
    "authors",
    "leaf_product",
)

# A row missing any of these after scrubbing is incomplete.
CRITICAL_COLUMNS = ("contact_name", "contact_email", "report_title", "event_action", "event_date")

# The characters Python's str.strip() removes: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text that the clean profile's scrub turns into null after trimming (case-sensitive).
SCRUB_TOKENS = ("", "nan", "NaN", "NULL", "none", "None")

# Whole-cell null markers a file reader turns into null before any trimming.
READER_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Suffix of a report's file name after the account name.
REPORT_NAME_SUFFIX = "_Readership_Report"

# Rows per reader-list page of the PDF report.
READER_PAGE_SIZE = 38

# Label widths of the printed ranking tables.
LABEL_WIDTHS = {
    "top_reports": 40,
    "top_authors": 40,
    "top_readers": 28,
    "reader_list": 55,
    "top_products_raw": 24,
}


@dataclass(frozen=True)
class CleanConfig:
    """Parameters of the clean profile (lower-cased vocabulary)."""

    open_action: str = "initial_open"
    click_action: str = "click"
    download_action: str = "downloadproduct"
    email_source: str = "email"
    portal_sources: tuple[str, ...] = ("my quillmark", "myquillmark", "portal")
    login_actions: tuple[str, ...] = ("login",)
    login_hosts: tuple[str, ...] = ("login.quillmark.example",)
    scrub_tokens: tuple[str, ...] = SCRUB_TOKENS
    top_products_k: int = 8
    top_reports_k: int = 5
    top_authors_k: int = 5
    top_readers_k: int = 10
    product_share_k: int = 6
    page_size: int = READER_PAGE_SIZE

    @property
    def known_actions(self) -> tuple[str, ...]:
        return (self.open_action, self.click_action, self.download_action, *self.login_actions)

    @property
    def known_sources(self) -> tuple[str, ...]:
        return (self.email_source, *self.portal_sources, *self.login_hosts)


@dataclass(frozen=True)
class RawConfig:
    """Parameters of the raw profile: exact-case actions and exact headers."""

    open_action: str = "initial_open"
    click_action: str = "click"
    download_action: str = "DownloadProduct"
    required_headers: tuple[str, ...] = (
        "Contact Name",
        "Contact Email",
        "EventAction",
        "EventDate",
        "Report Title",
        "Authors",
        "Leaf product",
    )
    eligible_formats: tuple[str, ...] = ("xlsx",)
    top_products_k: int = 6
    top_reports_k: int = 5
    top_authors_k: int = 5
    top_readers_k: int = 10


DEFAULT = CleanConfig()
RAW = RawConfig()
