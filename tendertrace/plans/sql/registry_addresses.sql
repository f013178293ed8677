SELECT tax_digits,
       CASE WHEN street <> '' OR town <> ''
            THEN concat(street, ', ', house_number, ' - ', district, ', ', town, '/', state) END AS address
FROM registry_sites
