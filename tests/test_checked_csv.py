from decimal import Decimal

from starmart.sources.checked_csv import broken_lines, file_quality, load_checked_sales, sound_lines
from starmart.sources.feed import FEED_COLUMNS

# Made-up lines, some broken on purpose.
SOUND = [
    'Retail,"Chile, ""north""\nand south",Lamp,None,5.0,1,2.5,10,0,1.0E7,5,5,2025-01-02,1,January,2025',
    ",,,,,,,,,,,,,,,",
    'Online,a,"",c,"",1,2,3,4,,6,7,x,1,"",2025',
]
BROKEN = {
    "a,b,c,d,5": "too_few",
    '"a,b,c,d,e,f,g,h,i,j,k,l,m,n,o,p",b': "too_few",
    'a,"line\nbreak",c,d,1,1,1,1,1,1,1,1,x,1,May,2025,': "too_many",
    'a,"x, ""y""",c,d,1,n/a,1,1,1,1,1,1,x,1,May,2025': "bad_value",
    "a,b,c,d,5d,1,1,1,1,1,1,1,x,1,May,2025": "bad_value",
    "a,b,c,d,NaN,1,1,1,1,1,1,1,x,1,May,2025": "bad_value",
    "a,b,c,d,1,1,1,1,1,1,1,1,x,1.5,May,2025": "bad_value",
}


def test_broken_lines_are_kept_apart(spark, tmp_path):
    folder = tmp_path / "files" / "source_system=erp" / "batch_date=2025-01-02"
    folder.mkdir(parents=True)
    (folder / "part.csv").write_text("\n".join([",".join(FEED_COLUMNS), *SOUND, *BROKEN]) + "\n")
    table = str(tmp_path / "table")
    load_checked_sales(spark, str(tmp_path / "files"), table)
    assert {r.raw_line: r.reason for r in broken_lines(spark, table).collect()} == BROKEN
    sound = {r.segment: r for r in sound_lines(spark, table).collect()}
    assert set(sound) == {"Retail", None, "Online"}
    assert sound["Retail"].country == 'Chile, "north"\nand south' and sound["Retail"].units_sold == 5.0 and sound["Retail"].sales == Decimal(10_000_000)
    assert not any(v for k, v in sound[None].asDict().items() if k != "source_file")
    online = sound["Online"]
    assert online["product"] is None and online.units_sold is None and online.sales is None and online.cogs == 6
    quality = file_quality(spark, table).collect()
    assert [tuple(r) for r in quality] == [("landing/sales/erp/sales-data-2025-01-02.csv", 3, 2, 1, 4, Decimal(10_000_000))]
