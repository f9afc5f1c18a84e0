-- Type-2 intervals of users over username, email, age and country.
with h as (
    select h.*, coalesce(f.commit_ts, timestamptz '2025-03-01 00:00:00+00') as start_ts
    from ({{users_history}}) h
    left join (select distinct version, commit_ts from change_feed
               where table_name = 'public.app_users') f
      on h._version = f.version and h._version <> 0
), neighbours as (
    select *, lag(struct_pack(_is_deleted, username, email, age, country))
                  over (partition by user_id order by _version) as prev
    from h
), opens as (
    select user_id, _version, start_ts, username, email, age, country, true as opens
    from neighbours
    where _is_deleted = 0
      and prev is distinct from struct_pack(_is_deleted, username, email, age, country)
), events as (
    select * from opens
    union all
    select user_id, _version, start_ts, null, null, null, null, false from h where _is_deleted = 1
), nxt as (
    select *, lead(start_ts) over (partition by user_id order by _version) as valid_to from events
)
select user_id, _version as from_version, start_ts as valid_from, valid_to,
       username, email, age, country, valid_to is null as is_current
from nxt where opens
