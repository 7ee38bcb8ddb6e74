-- One row per distinct interaction.
select distinct * from interactions
