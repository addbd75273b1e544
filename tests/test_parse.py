from helpers import rows, write_lines

from tidemark.jobs import pairs as P
from tidemark.jobs import readings as R
from tidemark.jobs import tokens as T


def test_reading_edge_cases(spark, scratch_dir):
    lines = [
        "k , 1 , +2",        # spaces around fields
        ",1,2",              # empty key is a key
        "k,1",               # two fields
        "k,1,2,",            # trailing comma: four fields
        "k,1.5,2",           # decimal time
        "k,1,2147483648",    # value beyond 32 bits
        "\tk　,　7,-0\r",  # tab, full-width space, CR
        None,
        "   ",
        "k,253402300800,1",  # beyond year 9999
        "k,٣,1",             # Arabic-Indic digit
        "K,007,5",
    ]
    write_lines(spark, scratch_dir, "reading_lines", lines)
    got = rows(R.parse_readings(spark, scratch_dir))
    assert got == [(0, "k", 1, 2), (1, "", 1, 2), (6, "k", 7, 0), (11, "K", 7, 5)]
    rej = dict((r["seq"], r["reason"]) for r in R.reading_rejects(spark, scratch_dir).collect())
    assert rej == {2: "fields", 3: "fields", 4: "time", 5: "value", 7: "null", 8: "blank",
                   9: "time", 10: "time"}


def test_pair_edge_cases(spark, scratch_dir):
    lines = ["k,5,extra", "k", "k,x", ",5", " \t,5", "alice,+10", "b,00042", "c,1e2",
             "d,2147483648", None, "", "Team-01 , -3\r"]
    write_lines(spark, scratch_dir, "pair_lines", lines)
    got = rows(P.parse_pairs(spark, scratch_dir))
    assert got == [(0, "k", 5), (5, "alice", 10), (6, "b", 42), (11, "Team-01", -3)]
    rej = dict((r["seq"], r["reason"]) for r in P.pair_rejects(spark, scratch_dir).collect())
    assert rej == {1: "fields", 2: "value", 3: "key", 4: "key", 7: "value", 8: "value",
                   9: "null", 10: "blank"}


def test_tokens_and_routes(spark, scratch_dir):
    lines = [
        "5, 12, -3, hello, 42, -17, 8, oops, 99",
        " 0 -0 +5 007,, 1.5\t1e3 - 9223372036854775808 −5 ",
        ",, ,",
    ]
    write_lines(spark, scratch_dir, "token_lines", lines)
    got = rows(T.side_output_routing(spark, scratch_dir), "seq", "pos", "token", "route", "number")
    first = [r for r in got if r[0] == 0]
    assert [r[3] for r in first] == ["valid", "valid", "negative", "invalid", "valid", "negative",
                                     "valid", "invalid", "valid"]
    second = {r[2]: (r[3], r[4]) for r in got if r[0] == 1}
    assert second["0"] == ("valid", 0) and second["-0"] == ("valid", 0)
    assert second["+5"] == ("valid", 5) and second["007"] == ("valid", 7)
    for bad in ("1.5", "1e3", "-", "9223372036854775808", "−5"):
        assert second[bad] == ("invalid", None)
    assert [r[1] for r in got if r[0] == 1] == list(range(9))
    assert not [r for r in got if r[0] == 2]
