-- The raw member export, every row as given.
SELECT * FROM optin_members
