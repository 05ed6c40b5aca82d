"""The recorded three-load sequences of the original loader: digest prefixes and
table contents after each load.  The rows are the sample's invented records."""

import datetime as dt

from tidewater.plans.loads import load_file
from tidewater.sources.tables import Warehouse

DAY = dt.date(2020, 8, 10)
INS = "policyID string, statecode string, county string, eq_site_limit string"
A = ("119736", "FL", "US", "498960")
B = ("448094", "FL", "IN", "1322376.3")
C = ("448094", "FP", "IN", "1322376.3")
D = ("1234", "FG", "IN", "123456")
PREFIX = {A: ("035855529dacf6378", "2c7fe74c31b6fc0c1"), B: ("54b967f71924ac950", "468308a09a1cc11fc"),
          C: ("54b967f71924ac950", "f3cbcd503478a2654"), D: ("2b0810f5c68622cc3", "371cad2f4af1d5804")}

PER = "id string, first_name string, email string, gender string"
P = ("1", "Rivkah", "rmayston0@economist.com", "Female")
Q = ("2", "Lyndell", "lmackibbon1@shop-pro.jp", "Female")
R = ("2", "Lyndell", "lyndy@shop-pro.jp", "Female")
S = ("7", "Eran", "edivver6@chicagotribune.org", "Female")
T = ("10", "Kamilah", "kbogaert9@newhorizon.com", "Female")
PPREFIX = {P: ("0dec251a3c0e9653e", "725bcd111246aede5"), Q: ("0ec1bba5852e5ac2f", "1ecdad879538b7ba8"),
           R: ("0ec1bba5852e5ac2f", "0c3bf35ff13dc5c3f"), S: ("a44e662751835f2db", "5b6cc4a4a09cd3773"),
           T: ("88c7574d2749d3125", "94a802b7c04399eb1")}


def test_insurance_type1_sequence(spark):
    wh = Warehouse.scratch(spark, "recorded-ins")
    for load in ([A, B], [A, C], [A, C, D]):
        load_file(wh, "sales", "insurance", spark.createDataFrame(load, INS), 1, ["policyID"], ["county"])
        t = wh.read("sales", "insurance")
        assert t.columns == ["policyID", "statecode", "eq_site_limit", "primarykey", "recordhash", "county"]
        got = {(r.policyID, r.statecode, r.county, r.eq_site_limit): (r.primarykey[:17], r.recordhash[:17])
               for r in t.collect()}
        assert got == {row: PREFIX[row] for row in load}


def test_personal_type2_sequence(spark):
    for parts in (["gender"], ["activeflag", "gender"]):
        wh = Warehouse.scratch(spark, "recorded-per")
        expected = [
            {P: (1, DAY, dt.date(9999, 12, 31)), Q: (1, DAY, dt.date(9999, 12, 31))},
            {P: (1, DAY, dt.date(9999, 12, 31)), Q: (0, DAY, dt.date(2020, 8, 9)), R: (1, DAY, dt.date(9999, 12, 31))},
        ]
        expected.append({**expected[1], S: (1, DAY, dt.date(9999, 12, 31)), T: (1, DAY, dt.date(9999, 12, 31))})
        for load, want in zip(([P, Q], [P, R], [S, T]), expected):
            load_file(wh, "crm", "personal", spark.createDataFrame(load, PER), 2, ["id"], parts, load_date=DAY)
            rows = wh.read("crm", "personal").collect()
            got = {(r.id, r.first_name, r.email, r.gender): (r.activeflag, r.start_date, r.end_date) for r in rows}
            assert got == want
            assert all((r.primarykey[:17], r.recordhash[:17]) == PPREFIX[(r.id, r.first_name, r.email, r.gender)]
                       for r in rows)
        assert wh.read("crm", "personal").columns[-len(parts):] == parts
