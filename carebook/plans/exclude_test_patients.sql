-- People who are not flagged as test records by a live type-28 attribute.
SELECT person_id, gender, birthdate FROM person
WHERE person_id NOT IN (SELECT person_id FROM person_attribute
                        WHERE person_attribute_type_id = 28 AND NOT voided AND lower(rtrim(value)) = 'true')
