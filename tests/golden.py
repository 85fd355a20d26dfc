"""A hand-made 17-row export covering the clean profile's cases, and its raw-profile variant.

All names, emails and accounts are made up for the tests.
"""

from __future__ import annotations

from readlens.config import CleanConfig

GOLDEN_CSV = """\
 name ,Email,source,action,date,title,author,product,client
Ann,ann@example.org,Email,initial_open,2024-01-05 09:00:00,Rates,Kim,Macro,Beta Co
Ann,ann@example.org,Portal,initial_open,2024-01-05 09:00:00,Rates,Kim,Macro,Beta Co
Ann,ann@example.org,Email,initial_open,2024-01-05 09:00:01,Rates,Kim,Macro,Beta Co
Ann,ANN@example.org,Email,initial_open,2024-01-05 09:00:00,Rates,Kim,Macro,Beta Co
" Bo ",bo@example.org,My Harbour,INITIAL_OPEN,2024-02-01 10:00:00,Oil,Lee,Energy,Acme
Bo,bo@example.org,email,initial_open,2024-02-02 10:00:00,Oil,Kim; Lee,none,Acme
Bo,bo@example.org,myharbour,click,2024-02-02 10:05:00,Oil,Lee,Energy,Acme
Cy,cy@example.org,,initial_open,2024-04-01 08:00:00,Gold,,Metals,Acme
Di,di@example.org,Email,click,2024-04-02 08:00:00,Gold,Lee,Metals,
Di,di@example.org,Portal,DownloadProduct,2025-01-03 08:00:00,Gold,Lee,Metals,Beta Co
,,,,,,,,
None,ed@example.org,Email,initial_open,2024-01-06 09:00:00,Rates,Kim,Macro,Acme
Ed,ed@example.org,Email,initial_open,not a date,Rates,Kim,Macro,Acme
Ed,ed@example.org,Portal,Login,2023-12-31 09:00:00,Rates,,,Acme
Ed,ed@example.org,login.harbour.example,click,2024-01-07 09:00:00,Rates,Kim,Macro,Acme
Ed,ed@example.org,Portal,login,2024-01-08 09:00:00,,,,Acme
Fay,fay@example.org,Portal,initial_open,2025-01-10 12:00:00,Rates,Kim,Macro,
"""

GOLDEN_FILE = "Analytics_Northwind.csv"

# The golden export spells its portal channel and login host this way.
GOLDEN_CONFIG = CleanConfig(
    portal_sources=("my harbour", "myharbour", "portal"),
    login_hosts=("login.harbour.example",),
)

RAW_HEADER = "Contact Name,Contact Email,EventSource,EventAction,EventDate,Report Title,Authors,Leaf product,Account Name"


def raw_csv() -> str:
    """The golden rows under exact canonical headers, without the malformed-date row."""
    lines = GOLDEN_CSV.splitlines()
    body = [line for i, line in enumerate(lines[1:], start=1) if i != 13]
    return "\n".join([RAW_HEADER, *body]) + "\n"
