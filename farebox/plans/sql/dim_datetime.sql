-- dim_datetime: expected result in DuckDB SQL over the trip views.
SELECT * FROM dim_datetime
