"""The variation report on small hand-made marts and against exact arithmetic.

Group names and values of the hand-made marts are made up for the tests.
"""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest

from indicator_mart.plans import variation

R = "Taxa de Resolvidas em 5 dias úteis"
OTHER = "Outro indicador"
MONTHS = {1: dt.date(2015, 1, 1), 2: dt.date(2015, 2, 1), 3: dt.date(2015, 3, 1), 4: dt.date(2015, 4, 1)}


def make_mart(spark, rows):
    """rows: (service id, group name, month number, indicator, value) -> (facts, tempo, grupo)."""
    groups = sorted({r[1] for r in rows})
    gid = {g: i + 10 for i, g in enumerate(groups)}
    tempo = spark.createDataFrame([(100 + m, 2015, m, d) for m, d in MONTHS.items()],
                                  "id_tempo bigint, ano int, mes int, mes_ano date")
    grupo = spark.createDataFrame([(gid[g], g) for g in groups], "id_grupo bigint, nome_grupo string")
    facts = spark.createDataFrame(
        [(i + 1, s, gid[g], 100 + m, ind, Decimal(v), "made-up.ods") for i, (s, g, m, ind, v) in enumerate(rows)],
        "id_fato bigint, id_servico bigint, id_grupo bigint, id_tempo bigint, indicador string, "
        "valor decimal(20,3), source string")
    return facts, tempo, grupo


def report_rows(df):
    return [tuple(r) for r in df.collect()]


def D(x):
    return None if x is None else Decimal(x)


def test_first_row_zero_base_and_gaps(spark):
    rows = []
    for g, values in {"ALGAR": [80, 88, 66, 66], "CLARO": [50, 0, 40, 50], "OI": [60, None, 72, None]}.items():
        rows += [(1, g, m + 1, R, str(v)) for m, v in enumerate(values) if v is not None]
    rows += [(1, "OI", m, OTHER, v) for m, v in [(1, "1.001"), (2, "2"), (3, "3"), (4, "4")]]
    wide = variation.variation_report(*make_mart(spark, rows))
    assert wide.columns == ["mes_ano", "taxa_variacao_media", "ALGAR", "CLARO", "OI"]
    assert report_rows(wide) == [
        (MONTHS[1], D("0.00"), D("0.00"), D("0.00"), D("0.00")),
        (MONTHS[2], D("-45.00"), D("55.00"), D("-55.00"), None),
        (MONTHS[3], D("-1.67"), D("-23.33"), D("1.67"), D("21.67")),
        (MONTHS[4], D("12.50"), D("-12.50"), D("12.50"), None),
    ]


def test_group_in_two_services_is_one_series(spark):
    rows = [(1, "OI", 1, R, "80"), (1, "OI", 2, R, "90"), (2, "OI", 1, R, "40"), (2, "OI", 2, R, "50"),
            (1, "TIM", 1, R, "50"), (1, "TIM", 2, R, "55")]
    wide = variation.variation_report(*make_mart(spark, rows))
    assert report_rows(wide) == [
        (MONTHS[1], D("-16.67"), D("-33.33"), D("16.67")),
        (MONTHS[2], D("30.19"), D("-74.63"), D("-20.19")),
    ]


def test_mean_first_averages_services_before_the_change(spark):
    rows = [(1, "OI", 1, R, "80"), (1, "OI", 2, R, "90"), (2, "OI", 1, R, "40"), (2, "OI", 2, R, "50"),
            (1, "TIM", 1, R, "50"), (1, "TIM", 2, R, "55")]
    long = variation.variation_report_mean_first(*make_mart(spark, rows))
    assert report_rows(long) == [
        (MONTHS[1], "OI", D("0.00"), D("0.00")), (MONTHS[1], "TIM", D("0.00"), D("0.00")),
        (MONTHS[2], "OI", D("13.33"), D("3.33")), (MONTHS[2], "TIM", D("13.33"), D("-3.33")),
    ]


def test_deviation_uses_unrounded_mean(spark):
    rows = [(1, "NET", 1, R, "100"), (1, "NET", 2, R, "100.01"), (1, "SKY", 1, R, "100"), (1, "SKY", 2, R, "100")]
    wide = variation.variation_report(*make_mart(spark, rows))
    assert report_rows(wide) == [
        (MONTHS[1], D("0.00"), D("0.00"), D("0.00")),
        (MONTHS[2], D("0.01"), D("0.01"), D("-0.01")),
    ]


def test_explicit_columns_bind_by_name(spark):
    rows = [(1, "OI", 1, R, "80"), (1, "OI", 2, R, "90"), (1, "TIM", 1, R, "50"), (1, "TIM", 2, R, "55")]
    wide = variation.variation_report(*make_mart(spark, rows), groups=["VIVO", "TIM"])
    assert wide.columns == ["mes_ano", "taxa_variacao_media", "VIVO", "TIM"]
    # OI is not a column but still counts in the mean (12.5 + 10) / 2.
    assert report_rows(wide)[1] == (MONTHS[2], D("11.25"), None, D("-1.25"))


def test_column_names_keep_exact_text(spark):
    odd = ["O'BRIEN TEL", "A`B", "C\\D", "VOXA", "Voxa", "VOXA "]
    rows = [(1, g, m, R, str(50 + m)) for g in odd for m in (1, 2)]
    wide = variation.variation_report(*make_mart(spark, rows))
    assert wide.columns[2:] == sorted(odd)
    assert len(report_rows(wide)) == 2


def test_no_matching_rows_gives_empty_report(spark):
    rows = [(1, "OI", 1, OTHER, "80")]
    assert variation.variation_report(*make_mart(spark, rows)).count() == 0


def _round2(q):
    n = abs(q) * 100
    whole = n.numerator // n.denominator
    if n - whole >= Fraction(1, 2):
        whole += 1
    value = Decimal(whole) / 100
    return -value if q < 0 else value


def brute_force(facts_pd, tempo_pd, grupo_pd):
    """Exact rational version of the report, row by row."""
    x = facts_pd[facts_pd.indicador.str.lower().str.contains("resolvidas em 5 dias úteis", regex=False)]
    x = x.merge(tempo_pd[["id_tempo", "mes_ano"]], on="id_tempo").merge(grupo_pd, on="id_grupo")
    x = x.sort_values(["nome_grupo", "mes_ano", "id_servico", "indicador", "valor", "id_fato"])
    rates, seqs = {}, {}
    for _, grp in x.groupby("nome_grupo", sort=False):
        prev = None
        for i, r in enumerate(grp.itertuples()):
            v = Fraction(r.valor)
            rates[r.id_fato] = Fraction(0) if prev is None or prev == 0 else 100 * (v - prev) / prev
            seqs[r.id_fato] = i + 1
            prev = v
    x = x.assign(rate=x.id_fato.map(rates), seq=x.id_fato.map(seqs))
    means = {m: sum(g.rate, Fraction(0)) / len(g) for m, g in x.groupby("mes_ano")}
    last = x.sort_values("seq").groupby(["mes_ano", "nome_grupo"]).tail(1)
    dev = {(r.mes_ano, r.nome_grupo): _round2(r.rate - means[r.mes_ano]) for r in last.itertuples()}
    return {m: _round2(v) for m, v in means.items()}, dev, rates, seqs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_report_matches_exact_arithmetic(spark, data_root, scale):
    from indicator_mart.catalog import read_table
    folder = f"{data_root}/{scale}"
    facts, tempo, grupo = (read_table(spark, folder, n) for n in ("fato_indicador", "dim_tempo", "dim_grupo"))
    means, devs, rates, seqs = brute_force(facts.toPandas(), tempo.toPandas(), grupo.toPandas())
    rated = variation.pooled_rates(facts, tempo, grupo)
    got_means = {r.mes_ano: r.taxa_variacao_media for r in variation.monthly_mean(rated).collect()}
    got_devs = {(r.mes_ano, r.nome_grupo): r.deviation for r in variation.deviation_from_mean(rated).collect()}
    assert got_means == means
    assert got_devs == devs
    pc = variation.pct_change(variation.indicator_series(facts, tempo, grupo)).collect()
    assert len(pc) == len(rates)
    for r in pc:
        assert r.seq == seqs[r.id_fato]
        assert r.rate == pytest.approx(float(rates[r.id_fato]), rel=1e-12, abs=1e-12)


def test_wide_report_searches_no_group_names(spark):
    rows = [(1, f"G{i}", m, R, str(10 + i * m)) for i in range(6) for m in (1, 2, 3) if (i + m) % 3]
    facts, tempo, grupo = make_mart(spark, rows)
    names = ["G5", "nobody", "G2", "G0", "G3"]
    wide = variation.variation_report(facts, tempo, grupo, groups=names)
    long = variation.report_with_means(variation.pooled_rates(facts, tempo, grupo)).collect()
    cells = {(r.mes_ano, r.nome_grupo): r.deviation for r in long}
    means = {r.mes_ano: r.taxa_variacao_media for r in long}
    assert report_rows(wide) == [(m, means[m], *(cells.get((m, name)) for name in names)) for m in sorted(means)]
    # A map is searched from its start for every column, so the time would grow with their square.
    assert "map_from_entries" not in wide._jdf.queryExecution().toString()
