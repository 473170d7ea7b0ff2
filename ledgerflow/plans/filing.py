"""Namespaced XML statement filings, one document per requested company-month.

A document is produced as ordered fragment rows ``(request_id, section,
ordinal, fragment)``: the root opening, one fragment per header section,
one per transaction row, the control totals and the root closing.
Concatenating a request's fragments in ``(section, ordinal)`` order gives the
document. Large filings therefore never have to fit in one row;
``ledgerflow.sources.filings`` streams the fragments into one file for each
request and reads the files back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.xmltext import element, wrap
from ledgerflow.plans.reports import SCHEMA_VERSION, SYSTEM_CODE, ReportPlan

# Namespaces of the statement filing schema and of its shared type definitions.
TNS_URI = "http://jpk.mf.gov.pl/wzor/2019/09/27/09271/"
ETD_URI = "http://crd.gov.pl/xml/schematy/dziedzinowe/mf/2018/08/24/eD/DefinicjeTypy/"
XSI_URI = "http://www.w3.org/2001/XMLSchema-instance"

ROOT_OPEN = (
    f'<tns:JPK xmlns:etd="{ETD_URI}" xmlns:tns="{TNS_URI}" xmlns:xsi="{XSI_URI}" '
    f'xsi:schemaLocation="{TNS_URI} schema.xsd">'
)
ROOT_CLOSE = "</tns:JPK>"

# Section order inside a document.
ROOT, HEADER, ENTITY, ACCOUNT, BALANCES, ROWS, CONTROLS, END = range(8)


def _fragment(df: DataFrame, section: int, fragment, ordinal=None) -> DataFrame:
    return df.select(
        "request_id",
        F.lit(section).alias("section"),
        (ordinal if ordinal is not None else F.lit(0)).cast("int").alias("ordinal"),
        fragment.alias("fragment"),
    )


def filing_fragments(plan: ReportPlan, scope: str = "period") -> DataFrame:
    """Ordered XML fragments of every request that asks for a filing.

    ``scope='period'`` confines the account number and the debit total to the
    filed month, so that the total is the sum of the amounts printed;
    ``scope='reference'`` takes the account over the whole ledger and the debit
    total over all of the company's months. Sections without values are left
    out: a request for an unknown company has control totals only.
    """
    if scope not in ("period", "reference"):
        raise ValueError(f"unknown scope {scope!r}")
    requests = plan.filings.select("request_id")

    header = plan.filing_header()
    header_xml = wrap(
        "tns:Naglowek",
        element(
            "tns:KodFormularza",
            F.col("form_code"),
            f'wersjaSchemy="{SCHEMA_VERSION}" kodSystemowy="{SYSTEM_CODE}"',
        ),
        element("tns:WariantFormularza", F.col("variant")),
        element("tns:CelZlozenia", F.col("purpose")),
        element("tns:DataWytworzeniaJPK", F.col("created_at")),
        element("tns:DataOd", F.col("date_from")),
        element("tns:DataDo", F.col("date_to")),
        element("tns:DomyslnyKodWaluty", F.col("currency")),
        element("tns:KodUrzedu", F.col("office_code")),
    )

    entity = plan.filing_entity()
    entity_xml = wrap(
        "tns:Podmiot1",
        wrap(
            "tns:IdentyfikatorPodmiotu",
            element("etd:NIP", F.col("nip")),
            element("etd:PelnaNazwa", F.col("full_name")),
        ),
        wrap(
            "tns:AdresPodmiotu",
            element("etd:KodKraju", F.col("country_code")),
            element("etd:Wojewodztwo", F.col("province")),
            element("etd:Powiat", F.col("county")),
            element("etd:Gmina", F.col("municipality")),
            element("etd:Ulica", F.col("street")),
            element("etd:NrDomu", F.col("house_no")),
            element("etd:NrLokalu", F.col("flat_no")),
            element("etd:Miejscowosc", F.col("town")),
            element("etd:KodPocztowy", F.col("postcode")),
        ),
    )

    account_col = "account_period" if scope == "period" else "account_reference"
    account = plan.filing_account().filter(F.col(account_col).isNotNull())
    account_xml = wrap("tns:NumerRachunku", element("tns:NumerRachunku", F.col(account_col)))

    # A company may have several balance rows, each printed in a section of its own.
    each = Window.partitionBy("request_id").orderBy("opening_text", "closing_text")
    balances = plan.filing_balances().filter("opening_text IS NOT NULL OR closing_text IS NOT NULL").withColumn("ordinal", F.row_number().over(each))
    balances_xml = wrap(
        "tns:Salda",
        element("tns:SaldoPoczatkowe", F.col("opening_text")),
        element("tns:SaldoKoncowe", F.col("closing_text")),
    )

    rows = plan.filing_rows()
    rows_xml = wrap(
        "tns:WyciagWiersz",
        element("tns:NumerWiersza", F.col("row_label")),
        element("tns:DataOperacji", F.col("op_date_text")),
        element("tns:NazwaPodmiotu", F.col("client_name")),
        element("tns:OpisOperacji", F.col("description")),
        element("tns:KwotaOperacji", F.col("amount_text")),
        element("tns:RachunekBankowyKlienta", F.col("account_no")),
    )

    debits_col = "debits_printed" if scope == "period" else "debits_reference"
    controls = plan.control_totals()
    controls_xml = wrap(
        "tns:WyciagCtrl",
        element("tns:LiczbaWierszy", F.col("row_count").cast("string")),
        element("tns:SumaObciazen", F.col(debits_col)),
        element("tns:SumaUznan", F.col("credits")),
    )

    parts = [
        _fragment(requests, ROOT, F.lit(ROOT_OPEN)),
        _fragment(header, HEADER, header_xml),
        _fragment(entity, ENTITY, entity_xml),
        _fragment(account, ACCOUNT, account_xml),
        _fragment(balances, BALANCES, balances_xml, F.col("ordinal")),
        _fragment(rows, ROWS, rows_xml, F.col("ordinal")),
        _fragment(controls, CONTROLS, controls_xml),
        _fragment(requests, END, F.lit(ROOT_CLOSE)),
    ]
    return reduce(DataFrame.unionByName, parts)


def assemble_small(fragments: DataFrame) -> DataFrame:
    """One row per filing with the whole document as text.

    This collects a filing into one row, so it suits previews and tests of
    small filings; production output goes to files.
    """
    return fragments.groupBy("request_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("section", "ordinal", "fragment"))), lambda s: s["fragment"]
            ),
            "",
        ).alias("document")
    )

