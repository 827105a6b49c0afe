from tidemark.plans import migration as mg

USERS = "systemuserid string, internalemailaddress string, fullname string, firstname string, lastname string"
ACCOUNTS = ("ClientCode string, Client string, Suburb string, Region string, Country string, PostCode string, "
            "Address string, Phone string, PrimaryContactName string, Notes string, AccountManager string")


def _users(spark):
    # made-up directory users; one name repeated in upper case under a larger id
    return spark.createDataFrame([("id-2", "a@x", "Ana Lee", "Ana", "Lee"), ("id-9", "b@x", "ANA LEE", "ANA", "LEE"),
                                  ("id-5", "c@x", mg.DEFAULT_USER, "Ardel", "Quennith")], USERS)


def _accounts(spark, rows):
    return spark.createDataFrame([r + ("",) * (11 - len(r)) for r in rows], ACCOUNTS)


def test_accounts_resolve_managers_ignoring_case_with_default(spark):
    acc = _accounts(spark, [("C1", "Acme", "", None, "AU", "", "", "", "", "", "ana lee"),
                            ("C2", "Beta", "", "", "", "", "", "", "", "", "Nobody"),
                            ("C2", "Beta", "", "", "", "", "", "", "", "", "")])
    got = [(r["new_clientcode"], r["ownerid"], r["address1_city"]) for r in mg.migrate_accounts(acc, _users(spark)).collect()]
    assert sorted(got) == [("C1", "id-2", None), ("C2", "id-5", None), ("C2", "id-5", None)]


def test_contacts_split_names_and_fall_back_to_the_default_account(spark):
    acc = _accounts(spark, [("C1", "Acme"), ("C0", "acme"), ("D", mg.DEFAULT_ACCOUNT)])
    cols = ("FullName string, EmailAddress string, Company string, JobTitle string, BusinessPhone string, HomePhone string, "
            "MobileNumber string, FaxNumber string, Address string, Suburb string, State string, PostCode string, "
            "Country string, WebPage string, Description string, Customer string")
    rows = [(n,) + ("",) * 14 + (c,) for n, c in [("Jo Ann Smith", "ACME"), (" Lee", "Unknown"), ("Solo", None)]]
    got = {(r["firstname"], r["lastname"], r["parentcustomerid"]) for r in
           mg.migrate_contacts(spark.createDataFrame(rows, cols), acc).collect()}
    assert got == {("Jo", "Ann", "C0"), (None, "Lee", "D"), ("Solo", None, "D")}


def test_opportunities_encode_parse_and_record_rejects(spark):
    opts = spark.createDataFrame([("new_stream", "Consulting", 1, True), ("new_stream", "Build", 2, False),
                                  ("new_region", "North", 10, False)], "attribute string, label string, code int, is_default boolean")
    cols = ["ProjectName", "Discoveredby", "Owner", "Stream", "Client", "EstimatedValue", "EstimatedEngineeringHours",
            "ExpectedProjectDuration", "Region", "Zone", "VerticalIndustry", "ProposedAwardDate", "FirstRevenueDate",
            "WonLostDate", "ExistingCustomer", "ProjectDescription", "WinProbability", "ExpectedMargin", "SalesPhase"]
    base = dict.fromkeys(cols, "")
    r1 = {**base, "ProjectName": "P1", "Stream": "", "Region": "north", "EstimatedValue": "12.50",
          "EstimatedEngineeringHours": "40", "ProposedAwardDate": "1/2/2024", "WonLostDate": "2024-02-30",
          "SalesPhase": "QUOTED"}
    r2 = {**base, "ProjectName": "P2", "Stream": "Other", "Region": "", "EstimatedValue": "$1,234",
          "ExpectedProjectDuration": "TBC", "FirstRevenueDate": "2024-03-01", "SalesPhase": "Won"}
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in (r1, r2)], ", ".join(f"{c} string" for c in cols))
    acc = _accounts(spark, [("D", mg.DEFAULT_ACCOUNT)])
    got = {r["name"]: r for r in mg.migrate_opportunities(df, _users(spark), acc, opts).collect()}
    p1, p2 = got["P1"], got["P2"]
    assert (p1["new_stream"], p1["new_region"], p1["stage"], str(p1["estimatedvalue"])) == (1, 10, 3, "12.5000")
    assert str(p1["finaldecisiondate"]) == "2024-02-01" and p1["actualclosedate"] is None
    assert p1["reject_reasons"] == "WonLostDate" and p1["ownerid"] == "id-5" and p1["customerid"] == "D"
    assert (p2["new_stream"], p2["new_region"], p2["stage"]) == (None, None, 1)
    assert p2["reject_reasons"] == "EstimatedValue,ExpectedProjectDuration,Stream"
    closes = mg.derive_close_records(df).collect()
    assert [(c["opportunity"], c["statuscode"]) for c in closes] == [("P2", 3)]


def test_exported_items_come_back_unchanged(spark, scratch):
    """Made-up texts that are hard to keep in CSV."""
    texts = ['a\nb', 'a\r\nb', '"', 'x,"y",z', 'c:\\', '\\"', '  blanks\t ', 'é漢😀', '#', None]
    rows = [(t, (1, t) if t else None, (t, "site") if t else None) for t in texts + texts[:1]]
    items = spark.createDataFrame(rows + [("", (2, ""), ("", "site"))], "name string, owner struct<id:int,value:string>, page struct<url:string,description:string>")
    got = mg.export_items(items, f"{scratch}/items")
    want = [(t, t, t) for t in texts + texts[:1] + [None]]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
