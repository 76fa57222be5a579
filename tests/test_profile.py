"""Column profiles of untyped files."""

from rivulet.plans.survey import profile_answer_file


def profile(spark, folder, text):
    path = f"{folder}/file.csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return {r.column_name: tuple(r)[2:] for r in profile_answer_file(spark, path).orderBy("position").collect()}


def test_types_ranges_and_counts(spark, scratch):
    # A made-up file: one column per type, values that only look like a type, breaks inside fields.
    got = profile(spark, scratch, 'flag,n,x,day,odd day,text,none,big\n'
                  'true,9,1.5,2025-02-28,2025-02-30,"a,\nb",,99999999999999999999\n'
                  'false,10,-2,2024-12-31,2025-01-01," z",,1\n'
                  ',10,1e1,,,NaN,"",\n'
                  'true,-1,7,2025-02-28,2025-01-01,é,,1\n')
    assert got == {
        "flag": ("boolean", 4, 3, 2, "false", "true"),
        "n": ("bigint", 4, 4, 3, "-1", "10"),
        "x": ("double", 4, 4, 4, "-2", "1e1"),
        "day": ("date", 4, 3, 2, "2024-12-31", "2025-02-28"),
        "odd day": ("string", 4, 3, 2, "2025-01-01", "2025-02-30"),
        "text": ("string", 4, 4, 4, " z", "é"),
        "none": ("string", 4, 0, 0, None, None),
        "big": ("double", 4, 3, 2, "1", "99999999999999999999"),
    }


def test_a_file_without_rows_has_columns(spark, scratch):
    assert profile(spark, scratch, "a,b\n") == {"a": ("string", 0, 0, 0, None, None), "b": ("string", 0, 0, 0, None, None)}
