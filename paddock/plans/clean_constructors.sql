-- Cleaned constructors: name and nationality renamed, reference and link dropped.
SELECT constructorId, name AS c_name, nationality AS c_nationality FROM constructors
