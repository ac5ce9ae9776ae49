"""Message texts of the event types that report an object's state. Their codes differ between monitoring centres."""

ARMED = "Объект взят"
DISARMED = "Объект снят"

LINK_LOST = "Канал потерян"
LINK_RESTORED = "Канал восстановлен"

MAINS_LOST = "Сеть пропала"
MAINS_RESTORED = "Сеть восстановлена"
