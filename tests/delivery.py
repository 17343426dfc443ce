"""A minimal test delivery containing the three source CSV files."""

from reelmart.model import CPI_FILE, MOVIES_FILE, RATINGS_FILE
from tests.awkward import movie, movie_record

MOVIE = movie(
    genres="[{'id': 16, 'name': 'Animation'}]", overview='Two\nlines, "quoted"'
)


def write_delivery(
    folder, ratings=("1,1,4.0,20", "1,1,2.0,10", ",1,5.0,30"), movies=(MOVIE,)
) -> str:
    folder.mkdir()
    records = {
        RATINGS_FILE: ratings,
        MOVIES_FILE: map(movie_record, movies),
        CPI_FILE: ["2020-01-01,100.5"],
    }
    for layout, lines in records.items():
        (folder / layout.file_name).write_text(
            "\n".join([",".join(layout.columns), *lines])
        )
    return str(folder)
