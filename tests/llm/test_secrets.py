"""Credential findings on texts made up for this test; none of the keys is real."""

import random

from pyspark.sql import functions as F

from postlens.llm import secrets


def made_up(rnd, n):
    """Texts with an invented key, a plain number or neither, and whether a key is in them."""
    hexes = lambda k: "".join(rnd.choices("0123456789abcdef", k=k - 2)) + "a1"
    rows = []
    for i in range(n):
        text = rnd.choice([f"before AKIA{''.join(rnd.choices('ABCDEFGH234567', k=16))} after", f"my password={hexes(18)} here",
                           f'token = "{hexes(40)}" set', f"card {rnd.randrange(10**15, 10**16)} paid", "plain words of no interest"])
        rows.append((i, text, "src", "AKIA" in text or "password" in text or "token" in text))
    return rows


def test_forest_tells_keys_from_numbers(spark):
    schema = "doc_id long, text string, source string, holds_key boolean"
    seen = spark.createDataFrame(made_up(random.Random(1), 400), schema)
    forest = secrets.train_secret_forest(secrets.label_known_forms(secrets.find_candidates(seen)))
    unseen = spark.createDataFrame(made_up(random.Random(2), 400), schema)
    found = secrets.find_secrets(unseen, forest).withColumn("clean", secrets.redact(F.col("text"), F.col("findings"))).collect()
    right = sum(any(f.secret for f in r.findings or []) == r.holds_key for r in found)
    assert right >= 0.98 * len(found)
    for r in found:
        assert ("[secret]" in r.clean) == any(f.secret for f in r.findings or [])
        assert r.clean.replace("[secret]", next((f.value for f in r.findings or [] if f.secret), "")) == r.text


# Made up for this test: texts with an invented password, and the password.
PASSWORDS = [('password = "hunter2"', "hunter2"), ("db_password: Tr0ub4dor&3", "Tr0ub4dor&3"), ("pwd=P@ssw0rd!2024", "P@ssw0rd!2024"),
             ('secret = "correct-horse-battery-staple"', "correct-horse-battery-staple"), ('{"password": "two w0rds"}', "two w0rds"),
             ("prod_db1_password      => 'a1!b'", "a1!b"), ("see (token: x9$k).", "x9$k"), ("/?token=ab1&page=2", "ab1"),
             ('password          = "hunter2x"', "hunter2x"), ("api_key" + " " * 300 + ":" + "\t" * 40 + "q7-!x", "q7-!x"),
             ('token = secret = "s3cr3t!"', "s3cr3t!"), ('password = "' + "ab1\\n" * 5_000 + '"', "ab1\\n" * 5_000),
             ("password = " + "z9$" * 30_000, "z9$" * 30_000)]


def test_whatever_is_assigned_to_a_credentials_name(spark):
    schema = "doc_id long, text string, source string"
    rows = [(i, text, "src") for i, (text, _) in enumerate(PASSWORDS)]
    harmless = [(-1, "password: string", "src"), (-2, "token = os.environ['TOKEN']", "src"), (-3, "password=${DB_PASSWORD}", "src")]
    # Long invented keys outnumber the passwords by far, as in most corpora.
    keys = [r[:3] for r in made_up(random.Random(3), 2000)]
    forest = secrets.train_secret_forest(secrets.label_known_forms(secrets.find_candidates(spark.createDataFrame(keys + rows + harmless, schema))))
    found = secrets.find_secrets(spark.createDataFrame(rows + harmless, schema), forest)
    shown = {r.doc_id: (r.t, r.findings) for r in found.select("doc_id", secrets.redact(F.col("text"), F.col("findings")).alias("t"), "findings").collect()}
    for i, (text, password) in enumerate(PASSWORDS):
        assert shown[i][0] == text.replace(password, "[secret]"), shown[i]
    for i, text, _ in harmless:
        assert shown[i][0] == text, shown[i]


def test_odd_texts(spark):
    odd = [(1, None, None), (1, "", "x"), (2, "a1" * 5000, None), (2, "a1" * 5000, None), (3, "x 123456789012", "test/x")]
    docs = spark.createDataFrame(odd, "doc_id long, text string, source string").withColumn("findings", F.lit("old"))
    assert secrets.train_secret_forest(secrets.label_known_forms(secrets.find_candidates(docs.limit(0)))) == "0.0D"
    found = secrets.find_secrets(docs, "0.0D").select("doc_id", secrets.redact(F.col("text"), F.col("findings")).alias("t"), "findings").collect()
    assert sorted(r.t or "" for r in found) == sorted(t or "" for _, t, _ in odd)
    assert sorted(len(r.findings or []) for r in found) == [0, 0, 1, 1, 1]


def test_written_candidates_hold_no_value(spark):
    docs = spark.createDataFrame([(text, "src") for text, _ in PASSWORDS], "text string, source string")
    written = secrets.find_candidates(docs)
    assert [f.name for f in written.schema if f.dataType.simpleString() == "string"] == []
