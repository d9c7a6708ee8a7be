"""Golden dataset: two days of log lines and their hand-computed expected reports.

The lines are synthetic. Those after the empty line are intentionally malformed, one for each
remaining validation step.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path

from tests.builders import write_log

FIRST_DAY = date(2014, 8, 20)
SECOND_DAY = date(2014, 8, 21)

FIRST_DAY_LINES = """\
STARTSESS||appA||s1||20140820010000||20140820100000||u1||kr||KO||phone 5||4.4||720x1184||1.0
PAGEVIEW||appA||s1||20140820010010||20140820100010||u1||kr||KO||phone 5||4.4||720x1184||1.0
PAGEVIEW||appA||s1||20140820010010||20140820100010||u1||kr||KO||phone 5||4.4||720x1184||1.0
EVENT||appA||c1||s1||20140820010015||20140820100015||u1||kr||KO||phone 5||4.4||720x1184||1.0
ENDSESS||appA||s1||20140820010020||20140820100020||u1||kr||KO||phone 5||4.4||720x1184||1.0
ENDSESS||appA||s1||20140820010030||20140820100030||u1||kr||KO||phone 5||4.4||720x1184||1.0
STARTSESS||appA||s2||20140820055950||20140820145950||u1||kr||KO||phone 5||4.4||720x1184||1.0
EVENT||appA||c1||s2||20140820060020||20140820150020||u1||kr||KO||phone 5||4.4||720x1184||1.0
STARTSESS||appA||s3||20140820235950||20140820165950||u2||NULL||||a|b||7.1||640x960||2.0||Beta
EVENT||appB||c2||s4||20140820120000||20140820210000||u1||JP||ja||tab||7.1||640x960||1.0

HELLO||appA
PAGEVIEW||appA||s9
PAGEVIEWX||appA||s9||20140820010000||20140820100000||u9||KR||ko||d||1||1x1||1
PAGEVIEW||app-A||s9||20140820010000||20140820100000||u9||KR||ko||d||1||1x1||1
EVENT||appA||NULL||s9||20140820010000||20140820100000||u9||KR||ko||d||1||1x1||1
PAGEVIEW||appA||NULL||20140820010000||20140820100000||u9||KR||ko||d||1||1x1||1
PAGEVIEW||appA||s9||yesterday||20140820100000||u9||KR||ko||d||1||1x1||1
PAGEVIEW||appA||s9||20140820010000||20140820100000||NULL||KR||ko||d||1||1x1||1""".split(
    "\n"
)

SECOND_DAY_LINES = """\
ENDSESS||appA||s3||20140821000050||20140820170050||u2||US||en||a|b||7.1||640x960||2.0
STARTSESS||appA||s5||20140821020000||20140821110000||u3||KR||ko||phone 5||4.4||720x1184||1.1
STARTSESS||appA||s0||20140819030000||20140819120000||u1||KR||ko||phone 5||4.4||720x1184||0.9\
""".split("\n")

_COMPONENT_REPORTS = {
    "component_new_users": "appA,c1,1; appB,c2,1",
    "component_users_sessions": "appA,c1,1,2; appB,c2,1,1",
    "component_frequency": "appA,c1,2,1; appB,c2,1,1",
    "component_sessions_by_hour": "appA,c1,10,1; appA,c1,15,1; appB,c2,21,1",
}
FIRST_DAY_REPORTS = {
    "new_users": "appA,2; appB,1",
    "users_sessions": "appA,2,3; appB,1,1",
    "session_frequency": "appA,1,1; appA,2,1; appB,1,1",
    "sessions_by_hour": "appA,10,1; appA,14,1; appA,16,1; appB,21,1",
    "session_length_histogram": "appA,30,2",
    "page_views": "appA,5",
    "device_distribution": "appA,A/B,1,1; appA,PHONE 5,1,2; appB,TAB,1,1",
    "country_distribution": "appA,KR,1,2; appA,UNKNOWN,1,1; appB,JP,1,1",
    **_COMPONENT_REPORTS,
}
BOTH_DAYS_REPORTS = {
    "new_users": "appA,3; appB,1",
    "users_sessions": "appA,3,5; appB,1,1",
    "session_frequency": "appA,1,2; appA,3,1; appB,1,1",
    "sessions_by_hour": "appA,10,1; appA,11,1; appA,12,1; appA,14,1; appA,16,1; appB,21,1",
    "session_length_histogram": "appA,30,2; appA,60,1",
    "page_views": "appA,7",
    "device_distribution": "appA,A/B,1,1; appA,PHONE 5,2,4; appB,TAB,1,1",
    "country_distribution": "appA,KR,2,4; appA,UNKNOWN,1,1; appA,US,1,1; appB,JP,1,1",
    **_COMPONENT_REPORTS,
}


def write(folder: Path) -> Path:
    write_log(folder, FIRST_DAY, FIRST_DAY_LINES)
    write_log(folder, SECOND_DAY, SECOND_DAY_LINES)
    return folder


def format_rows(rows: list[tuple]) -> str:
    """Serialize rows in the format used by the expected reports."""
    return "; ".join(",".join(map(str, row)) for row in rows)
