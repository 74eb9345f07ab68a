"""Hand-made scanned workbooks for the ingest and load tests.

All names and values are made up for the tests.
"""

import datetime as dt

R = "Taxa de Resolvidas em 5 dias úteis"
HEADER = ["GRUPO ECONÔMICO", "VARIÁVEL", "2015-01", "2015-02", "2015-03", "2015-04"]
BASE_DATA = [
    ["ALGAR", R, "80", "88", "66", "66"],
    ["CLARO", R, "50", "0", "40", "50"],
    ["OI", R, "60", None, "72", None],
    ["OI", "Outro indicador", "1.0005", "2", "3", "4"],
]

SHEET_SCHEMA = "source string, sheet int, sheet_row int, cells array<string>"
MANIFEST_SCHEMA = "source string, servico string, ano int, url string, published_at timestamp_ntz"


def sheet(source, header=HEADER, data=BASE_DATA, footer=(("Fonte: dados inventados",),), sheet_no=0):
    """Rows of one scanned sheet: 8 title rows, the header on row 8, data, footnotes, blanks."""
    rows = [(source, sheet_no, 0, ["Indicadores de atendimento (inventado)"])]
    rows += [(source, sheet_no, i, []) for i in range(1, 8)]
    rows.append((source, sheet_no, 8, list(header)))
    r = 9
    for cells in data:
        rows.append((source, sheet_no, r, list(cells)))
        r += 1
    for cells in footer:
        rows.append((source, sheet_no, r, list(cells)))
        r += 1
    rows += [(source, sheet_no, r + i, []) for i in range(3)]
    return rows


def manifest_row(source, servico, ano=2015, published=dt.datetime(2016, 2, 1)):
    return (source, servico, ano, f"https://example.invalid/{source}", published)
