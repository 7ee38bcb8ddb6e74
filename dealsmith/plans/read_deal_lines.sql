-- Every archive line as stored.
select line_id, landed_on, area, line from archive_lines
