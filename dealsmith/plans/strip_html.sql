-- The text nodes of every record's description and fine print.
select id, regexp_replace(coalesce(description, ''), '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!?][^>]*>', '', 'g') as description_text,
  regexp_replace(coalesce(fine_print, ''), '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!?][^>]*>', '', 'g') as fine_print_text
from flat_deals
