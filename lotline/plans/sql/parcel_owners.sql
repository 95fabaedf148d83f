-- uses: first_assessments
SELECT handle AS Handle,
       nullif(trim(regexp_replace(regexp_replace(upper(owner_name), '[.,]', '', 'g'), ' +', ' ', 'g'), ' '), '')
           AS owner_key,
       nullif(trim(regexp_replace(regexp_replace(upper(owner_addr), '[.,]', '', 'g'), ' +', ' ', 'g'), ' '), '')
           AS address_key
FROM first_assessments
WHERE handle IS NOT NULL
