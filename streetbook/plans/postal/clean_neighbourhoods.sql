SELECT DISTINCT * FROM typed_neighbourhoods
