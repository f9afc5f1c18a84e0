-- Folders with files that are neither named, nor above or below a named folder.
with named as (
    select distinct rtrim(folder, '/') as named
    from (select unnest(folders) as folder from folder_references) where folder is not null
), folders as (
    select destination_table, regexp_replace(path, '/[^/]*$', '') as folder, count(*) as files,
           cast(sum(size_bytes) as bigint) as size_bytes, max(modified_at) as last_written
    from stored_files group by all
)
select * from folders f
where not exists (
    select 1 from named n
    where n.named = f.folder or starts_with(f.folder, n.named || '/') or starts_with(n.named, f.folder || '/'))
